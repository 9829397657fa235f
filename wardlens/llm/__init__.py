"""Operations for preparing language-model training data from the ``documents`` and ``conversations`` tables."""
