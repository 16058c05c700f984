"""grist: batch analytics jobs on Spark DataFrames.

The package is organised by concern:

* ``sources``   -- readers and writers (Parquet, CSV, JSON, text, fixed-width lines,
                   key/value text output, clustered and partitioned layouts).
* ``functions`` -- column expressions (tokenising, title parsing, stable hashing).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks and jobs: relational
                   reports, word counts, basket co-occurrence, climate ranges,
                   recommender splits, popularity, ALS, ranking metrics, user similarity.
* ``plans``     -- end-to-end jobs that read named tables from a data folder and return
                   the result DataFrame, each beside its SQL statement where one exists.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.

Every function returns a lazy DataFrame; Catalyst plans the work when the caller acts.
"""

__version__ = "0.1.0"
