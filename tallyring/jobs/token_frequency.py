"""Token frequency job: ``python -m tallyring.jobs.token_frequency INPUT OUTPUT``.

Counts case-sensitive comma-separated fields of every line and writes one
unquoted ``(token,cnt)`` line per token, most frequent first (ties by token).
The job fails when OUTPUT already exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyring.functions.text import physical_lines
from tallyring.jobs.common import line_job_args, read_line_table, session
from tallyring.plans.fields import count_tokens
from tallyring.sources.lines import distinct_lines
from tallyring.sources.sinks import write_tuple_text


def run(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Count the tokens of the lines at ``input_path`` and write ``(token,cnt)`` lines to ``output_path``."""
    lines = read_line_table(spark, input_path, fmt)
    if fmt == "parquet":
        lines = distinct_lines(lines, ["value"])
    physical = lines.select(F.explode(physical_lines("value")).alias("line"))
    write_tuple_text(count_tokens(physical), "token", "cnt", output_path)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point."""
    args = line_job_args("Count comma-separated tokens, most frequent first.").parse_args(argv)
    run(session("token_frequency"), args.input, args.output, args.format)


if __name__ == "__main__":
    main(sys.argv[1:])
