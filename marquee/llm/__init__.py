"""Preparation of text corpora for language-model training.

Each module holds one operator and, at its end, the query that applies it to the
corpus tables: token shards (``token_shards``), toxicity by nearest examples
(``toxicity``), line-level quality (``line_quality``), benchmark decontamination
(``decontaminate``), URL rules (``url_rules``), piece encoding (``pieces``), web
archives (``archives``), language identification (``language``), near-duplicate
fingerprints (``simhash``) and divergence rules (``divergence``).

Nothing else in the library imports this package.
"""
