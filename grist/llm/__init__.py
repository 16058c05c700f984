"""Operators for preparing language-model training text on Spark.

Each module holds one operator with a general DataFrame interface and, at its end, the job
that applies it to the tables of a data folder with production settings:

* ``line_dedup``          -- near-duplicate lines by deletion neighbourhoods.
* ``url_rules``           -- allow and block rules on urls by a sorted sweep.
* ``warc``                -- a WARC data source with filter pushdown, and archive writing.
* ``toxicity``            -- misspelling-tolerant lexicon matching with context scores.
* ``packing``             -- vector best-fit packing of token pieces into sequences.
* ``pii``                 -- personal data spans from patterns and boosted candidates.
* ``fingerprints``        -- mergeable bottom-k sketches of word shingles.
* ``lm_score``            -- document probability by partial matching over bytes.
* ``decontaminate``       -- benchmark passages found through canonical templates.
* ``jaccard_join``        -- exact Jaccard links between documents, and their groups.
* ``mixing``              -- documents of several sources, mixed to target sizes by hash thresholds.
* ``lexical_search``      -- the best documents for query texts by their terms.
* ``centroids``           -- vectors grouped around centroids, with exact distances.

``tokens`` and ``graph`` hold what several of them share.
"""
