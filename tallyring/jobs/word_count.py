"""Word count job: ``python -m tallyring.jobs.word_count INPUT OUTPUT``.

Counts case-folded whitespace-separated words of every line and writes one
unquoted ``word<TAB>cnt`` line per word in word order (UTF-8 byte order). The
job fails when OUTPUT already exists.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tallyring.jobs.common import line_job_args, read_line_table, session
from tallyring.operators.words import count_words
from tallyring.sources.lines import distinct_lines
from tallyring.sources.sinks import write_kv_text


def run(
    spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet", single_file: bool = False
) -> None:
    """Count the words of the lines at ``input_path`` and write ``word<TAB>cnt`` lines to ``output_path``."""
    lines = read_line_table(spark, input_path, fmt)
    lines = distinct_lines(lines, ["line_no", "value"]) if fmt == "parquet" else lines
    line_no = "line_no" if fmt == "parquet" else None
    write_kv_text(count_words(lines, line_no=line_no), "word", "cnt", output_path, single_file)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point."""
    parser = line_job_args("Count case-folded words, written in word order.")
    parser.add_argument("--single-file", action="store_true", help="write one output file (one task writes it)")
    args = parser.parse_args(argv)
    run(session("word_count"), args.input, args.output, args.format, args.single_file)


if __name__ == "__main__":
    main(sys.argv[1:])
