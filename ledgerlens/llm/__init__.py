"""Building and checking text corpora for language-model training on Spark.

Each module holds one operator over a table of documents (or vectors):
quality rules, line and document near-duplicates, source mixing, piece
segmentation, token counts, language-model scores, site-aware quality
scores, secret scans and nearest neighbours. `queries` binds them to a
folder of tables.
"""
