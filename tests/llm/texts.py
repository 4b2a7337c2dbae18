"""Small made-up documents, odd ones included, for the text operator tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, label string, size int"

PROSE = {
    "en": "the quick brown fox jumps over the lazy dog while the children watch from the garden wall",
    "de": "der schnelle braune fuchs springt über den faulen hund während die kinder von der mauer schauen",
    "fr": "le renard brun rapide saute par dessus le chien paresseux pendant que les enfants regardent",
}


def documents(spark, texts, sources=None, langs=None):
    """One row per text; the last three columns clash with names that operators use inside."""
    rows = [(n, t, langs[n] if langs else None, sources[n] if sources else None, None, "x", None, 7)
            for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "\n\t", "a", "ß é 漢字 😀", "word " * 30_000, "x" * 60_000, "1234 !? ²"]
