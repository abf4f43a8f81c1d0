"""corpusmill: Spark jobs that prepare, profile, train on and evaluate labelled product text.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into scans, prune columns and plan the
shuffles.  Python runs inside tasks only where Spark has no built-in function
(Unicode repair, string similarity, pluggable translation).

Modules:

* ``sources``    - declared-schema readers and writers for the tables and files.
* ``functions``  - column expressions (missing values, sanitising, tokens, labels).
* ``operators``  - reusable DataFrame operators grouped by task.
* ``plans``      - end-to-end jobs ``job(spark, data_dir, ...) -> DataFrame``.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
