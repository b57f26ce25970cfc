"""courier: mail-archive and text-corpus analytics on Spark DataFrames.

Layout:

* ``sources``   -- typed readers for the archive tables, the JSON-lines export,
  the canonical mail table, and stored-table round trips.
* ``functions`` -- column expressions (letter ratio, tokens, sentence cuts,
  UTC calendar fields, seeded draw hashes) shared by the operators.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: mailbox and
  sender statistics, time profiles, text cleaning, TF-IDF, topic search and the
  trigram language model.
* ``plans``     -- runnable jobs that bind the archive tables in a folder to the
  operators, one function per job taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming ingest and continuously maintained counts.
"""

__version__ = "0.1.0"
