"""An exact self-join of documents on the Jaccard similarity of their word shingles.

`join` is the entry point. It uses `shingles` to build the sets, `rarity` to prune documents with
too many exclusive shingles, `signatures` for prefix filtering and `tiles` to verify candidates.
"""
