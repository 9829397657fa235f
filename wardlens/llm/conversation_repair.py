"""Repairing the structure of conversations at the least cost.

A sound conversation may open with one system turn; then user and assistant
take turns, beginning with the user and ending with the assistant.  A row is
at fault if it is blank, repeats an earlier row (role and text), or breaks
off before a full stop, question or exclamation mark.  The edits, with what
they cost:

``K`` keep a row (0), ``R`` give it the role user or assistant (1), ``D``
delete it (2; a must for blank and repeated rows), ``I`` insert an empty
user or assistant turn (5).  A row that breaks off costs 5 more unless it is
deleted.

The cheapest edits follow from a vector: what the rest of a conversation
costs from each state (nothing yet, after system, after user, after
assistant).  Less its minimum, this vector takes few values, and so does the
way it changes over some rows.  A table therefore lists the changes for
every vector and every block of ``BLOCK`` rows, built once per Python worker
(the Four Russians' method).  A conversation is worked through from its end
by one lookup per block.  Then the blocks are expanded backward, row by row,
from the vector behind each, and read in their order.  In each state every
edit leads to one other state, so taking the first letter of the alphabet
among equally cheap edits gives the least string of all.

Only role, fault and a digest of each row meet in one task, one conversation
at a time and one byte per row, as many as its string of edits has.  Texts
are streamed when edits are applied, never held together.

Defined cases: a null role or text counts as empty; null turns come first;
rows with one turn number stand in order of role, the first letters and a
digest of their text; rows with a null conv_id make one conversation; other
columns are ignored; an empty table has no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import text_slices
from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir

BLOCK = 4
WHITE = " \t\n\x0b\f\r"
#: The state that a row leads to from each state, by the first letter of its role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MOVES = {
    "s": {START: AFTER_SYSTEM},
    "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
}
#: The role that user and assistant turns may have in each state.
NEXT_ROLE = {state: "assistant" if state == AFTER_USER else "user" for state in range(4)}
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: Row symbols: the role's letter (another one: 3), plus 4 if the text breaks off; rows that must go; filling.
LETTERS, MUST_GO, FILLING = "sua", 8, 9
AT_END = (0, 2 * INSERT, INSERT, 0)
REPAIR = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def after(state: int) -> int:
    """The state after a turn of the role that ``state`` asks for."""
    return MOVES[NEXT_ROLE[state][0]][state]


def step(rest: tuple[int, ...], symbol: int) -> tuple[list[int], list[str]]:
    """Cost from each state before a row, and the first edit, given the cost ``rest`` from each state behind it."""
    best = []
    for state in range(4):
        edits = [(DELETE + rest[state], "D")]
        if symbol < MUST_GO:
            extra = BROKEN * (symbol >= 4)
            edits.append((REROLE + extra + rest[after(state)], "R"))
            kept = MOVES.get((LETTERS + "-")[symbol % 4], {}).get(state)
            if kept is not None:
                edits.append((extra + rest[kept], "K"))
        best.append(min(edits))
    for _ in range(4):
        best = [min(b, (INSERT + best[after(state)][0], "I")) for state, b in enumerate(best)]
    return [c for c, _ in best], [e for _, e in best]


class BlockTables:
    """What every block of rows does to every cost vector."""

    def __init__(self) -> None:
        self.vectors = [AT_END]  # less their minimum
        changes: list[list[tuple[int, int]]] = []
        self.edits: list[list[list[str]]] = []
        for vector in self.vectors:  # grows while it is read
            changes.append([])
            self.edits.append([])
            for symbol in range(FILLING):
                costs, edits = step(vector, symbol)
                least = min(costs)
                normal = tuple(c - least for c in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                changes[-1].append((self.vectors.index(normal), least))
                self.edits[-1].append(edits)
            changes[-1].append((len(changes) - 1, 0))  # filling changes nothing
        one = np.array(changes)
        self.row = one[:, :, 0]
        codes = np.arange(10**BLOCK)
        self.next = np.repeat(np.arange(len(one))[:, None], len(codes), axis=1)
        self.cost = np.zeros_like(self.next)
        for place in range(BLOCK):  # the last row first
            symbol = codes // 10**place % 10
            self.cost += one[self.next, symbol, 1]
            self.next = one[self.next, symbol, 0]

    @lru_cache(maxsize=100_000)
    def expand(self, behind: int, code: int, state: int) -> tuple[str, int]:
        """Edits of one block entered in ``state``, and the state it is left in."""
        symbols = [code // 10**place % 10 for place in range(BLOCK)]
        vectors = [behind]
        for symbol in symbols:
            vectors.append(self.row[vectors[-1], symbol])
        out = ""
        for vector, symbol in reversed(list(zip(vectors, symbols, strict=False))):
            while symbol != FILLING:
                edit = self.edits[vector][symbol][state]
                out += edit
                if edit == "K":
                    state = MOVES[LETTERS[symbol % 4]][state]
                elif edit != "D":
                    state = after(state)
                if edit != "I":
                    break
        return out, state

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """Cost and edits of a conversation."""
        filled = np.frombuffer(bytes([FILLING]) * (-len(symbols) % BLOCK) + symbols, np.uint8).reshape(-1, BLOCK)
        codes = (filled @ 10 ** np.arange(BLOCK - 1, -1, -1)).tolist()
        vector, cost, behind = 0, 0, []
        for code in reversed(codes):
            behind.append(vector)
            cost += int(self.cost[vector, code])
            vector = int(self.next[vector, code])
        cost += self.vectors[vector][START]
        state, edits = START, []
        for code, vector in zip(codes, reversed(behind), strict=True):
            text, state = self.expand(vector, code, state)
            edits.append(text)
        return cost, "".join(edits) + "I" * (AT_END[state] // INSERT)


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts empty, and the columns that order rows of one turn number."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return plain.withColumns({"opening": F.left("text", F.lit(16)), "digest": F.md5("text")})


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text) its faults and the cheapest edits.

    Returns conv_id, ``gaps`` (missing turn numbers), the number of ``blank``, ``duplicate`` and ``truncated`` rows (each
    by its first fault), ``illegal`` (neighbouring rows whose roles may not follow each other), ``cost`` and ``audit``, the
    letters of the edits.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    rows = ordered(turns).select(
        "conv_id", "turn", "role", "opening", "digest",
        (bare == "").alias("blank"), F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    texts = rows.where("NOT blank").groupBy("conv_id", "role", "digest")
    seen = texts.agg(F.count("*").alias("n"), F.min("turn").alias("first"), F.count_if(F.isnull("turn")).alias("unnumbered"))
    r, s = rows.alias("r"), seen.where("n > 1").alias("s")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("conv_id", "role", "digest")]
    later = F.col("turn").isNotNull() & ((F.col("unnumbered") > 0) | (F.col("turn") > F.col("first")))
    marked = r.join(s, same[0] & same[1] & same[2], "left").select("r.*", F.coalesce(later, F.lit(False)).alias("later"))
    keys = ["conv_id", "turn", "role", "opening", "digest"]
    marked = marked.repartition("conv_id").sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = block_tables()
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in names), strict=True))
        found = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            found.append((conv_id, *inspect(own, tables)))
            if len(found) == 1000:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    names = [*keys, "blank", "ended", "later"]
    return marked.select(names).mapInArrow(run, f"conv_id bigint, {REPAIR}")


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    ints = [pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True))[:7]]
    names = ["conv_id", *(c.split(" ")[0] for c in REPAIR.split(", "))]
    return pa.RecordBatch.from_arrays([*ints, pa.array([r[7] for r in rows], pa.string())], names)


def inspect(rows: Iterable[tuple], tables: BlockTables) -> tuple:
    """Faults, cost and edits of one conversation's rows, which come in their order."""
    counts, symbols = dict.fromkeys(("blank", "duplicate", "truncated"), 0), bytearray()
    low = high = last = None
    numbers = illegal = 0
    for row in rows:
        _, turn, role, _, digest, blank, ended, later = row
        letter = role[:1]
        symbol = LETTERS.find(letter) % 4 if letter else 3
        if blank:
            fault, symbol = "blank", MUST_GO
        elif later or (last and last[1:5] == row[1:5]):
            fault, symbol = "duplicate", MUST_GO
        elif not ended:
            fault, symbol = "truncated", symbol + 4
        else:
            fault = None
        if fault:
            counts[fault] += 1
        symbols.append(symbol)
        illegal += last is not None and last[2][:1] + letter not in ("su", "ua", "au")
        if turn is not None:
            numbers += last is None or last[1] != turn
            low, high = turn if low is None else low, turn
        last = row
    gaps = 0 if low is None else high - low + 1 - numbers
    return gaps, *counts.values(), illegal, *tables.repair(bytes(symbols))


def edited(rows: Iterable[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) for the turns that are left of one conversation; its first row holds the edits alone."""
    rows = iter(rows)
    edits, state = iter(next(rows)["audit"]), START
    row = None
    for edit in edits:
        if edit != "I":
            row = next(rows)
        if edit == "D":
            continue
        if edit == "K":
            yield edit, row["role"], row["text"]
            state = MOVES[row["role"][0]][state]
        else:
            yield edit, NEXT_ROLE[state], "" if edit == "I" else row["text"]
            state = after(state)


def with_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows of every conversation in order, each after one row with what ``find_repairs`` found."""
    rows = ordered(turns)
    found = repairs.withColumn("found", F.lit(True))
    both = rows.unionByName(found, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.isnull("found"), "turn", "role", "opening", "digest"
    ).drop("turn", "opening", "digest", "found")


def streamed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Each conversation's id and rows, of which only one slice is held at a time."""
    return groupby((row for part in text_slices(batches) for row in part.to_pylist()), key=lambda row: row["conv_id"])


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, edit, role, text), ``turn`` counted from 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "turn", "edit", "role", "text"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        out: list[tuple] = []
        size = 0
        for conv_id, rows in streamed(batches):
            for turn, kept in enumerate(edited(rows)):
                out.append((conv_id, turn, *kept))
                size += 100 + len(kept[2])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], names)

    schema = "conv_id bigint, turn bigint, edit string, role string, text string"
    return with_repairs(turns, repairs).mapInArrow(run, schema)


def repair_digests(turns: DataFrame) -> DataFrame:
    """What ``find_repairs`` returns, with the SHA-256 of each repaired conversation, a line ``role:text`` per turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for _, rows in streamed(batches):
            head = next(rows)
            digest, between = hashlib.sha256(), b""
            for _, role, text in edited(chain([head], rows)):
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            out.append({**{n: head[n] for n in arrow.names[:-1]}, "repaired_sha256": digest.hexdigest()})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema=arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    ints = [(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    arrow = pa.schema([*ints, ("audit", pa.string()), ("repaired_sha256", pa.string())])
    repairs = write_table(find_repairs(turns), f"{work_dir(turns.sparkSession, 'repairs')}/repairs")
    return with_repairs(turns, repairs).mapInArrow(run, f"conv_id bigint, {REPAIR}, repaired_sha256 string")

