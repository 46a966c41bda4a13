"""tallyring: word and token counting, JSON and file landing, consistent-hash shard
assignment and path-keyed tree processing, written as Spark DataFrame jobs.

Subpackages:

* ``functions``  Column expressions (tokenizers, the ring hash, codecs, path helpers).
* ``sources``    Readers and writers (line tables, JSON lines, landed files, text sinks).
* ``operators``  DataFrame-to-DataFrame building blocks (counts, top-k, ring, tree ops).
* ``plans``      Whole jobs over a folder of tables, one function per job.
* ``streaming``  Structured Streaming versions of the jobs that follow a live feed.
* ``jobs``       Command-line entry points (``python -m tallyring.jobs.word_count``).
"""

__version__ = "0.1.0"
