"""The three end-to-end report jobs, runnable with ``spark-submit``.

* ``access-log-report INPUT PREFIX``: validates every log line, writes the
  per-client report ``ip,total_bytes,avg_bytes`` as one file ordered by ip to
  ``PREFIX_yyyyMMddHHmmss`` (local start time), requests per browser family to
  ``..._browsers`` and the rejected lines with their ``line_id`` to
  ``..._rejected`` (for text files also with the ``file`` they come from).
  The report is written only if accepted plus rejected lines equal the lines
  read.
* ``word-count-report INPUT PREFIX`` and ``number-count-report INPUT PREFIX``:
  write ``token<TAB>count`` lines ordered by token to ``PREFIX<epoch ms>``.

INPUT is a Parquet table with a ``value`` column (and ``line_id`` for the log
job) or, with ``--text``, plain or compressed text files.  ``--part-files``
writes ordered part files (sorted across and within files) instead of one
file, so no single task writes the whole report.  An existing output
folder is refused.  The process exits with status 1 when a job fails.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import logs, text
from logloom.session import build_session, checkpoint_dir, path_exists, scratch_path
from logloom.sources.sinks import OutputExistsError, delimited_sink, epoch_millis_stamp, local_time_stamp
from logloom.sources.text import text_scan


class ReconciliationError(RuntimeError):
    """Accepted plus rejected lines differ from the lines read."""


@dataclass
class AccessLogReport:
    folder: str
    browsers_folder: str
    rejected_folder: str
    lines: int
    accepted: int
    rejected: int
    traffic: DataFrame
    browsers: DataFrame


def _read_lines(spark: SparkSession, path: str, as_text: bool, keep: list[str]) -> DataFrame:
    """The input lines with the ``keep`` id columns (null where the input has none).

    Text files give each line a ``file`` column.
    """
    lines = text_scan(spark, path).withColumn("file", F.input_file_name()) if as_text else spark.read.parquet(path)
    ids = [F.col(c) if c in lines.columns else F.lit(None).cast("bigint").alias(c) for c in keep]
    return lines.select(*ids, "value")


def access_log_report(spark: SparkSession, input_path: str, prefix: str, stamp: str | None = None,
                      as_text: bool = False, single_file: bool = True) -> AccessLogReport:
    """Runs the access-log job; see the module docstring for its outputs.

    The input is read and matched once, into slim rows written to the shared
    checkpoint folder.  From them come the summary
    by (accepted, ip, browser family), far smaller than the input and
    checkpointed, from which the client report and the family counts roll up,
    and the quarantine table.  The lines read and the quarantined lines are
    then counted and reconciled with the summary.
    """
    folder = prefix + (stamp if stamp is not None else local_time_stamp())
    browsers_folder, rejected_folder = folder + "_browsers", folder + "_rejected"
    for f in (folder, browsers_folder, rejected_folder):
        if path_exists(spark, f):
            raise OutputExistsError(f"output folder exists: {f}")
    checkpoint_dir(spark)
    ids = ["line_id", "file"] if as_text else ["line_id"]
    lines = _read_lines(spark, input_path, as_text, ids)
    parsed = logs.line_fields(lines, fields=("ip", "bytes_raw"), keep=[*ids, "value"], browser=True)
    rejected = ~F.col("accepted")
    # One parse of the input yields a slim row per line: client, family and
    # bytes for accepted lines, id and raw text only for rejected ones.  Both
    # outputs are derived from it, so the input is read and matched once.
    slim_path = scratch_path(spark, "lines")
    parsed.select(
        "accepted", "ip", "browser", F.coalesce("bytes", F.lit(0)).alias("bytes"),
        *[F.when(rejected, F.col(c)).alias(c) for c in (*ids, "value")],
    ).write.parquet(slim_path)
    slim = spark.read.parquet(slim_path)
    summary = (
        slim.groupBy(F.col("accepted").alias("ok"), "ip", "browser")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))
        .checkpoint(eager=True)
    )
    slim.filter(rejected).select(*ids, "value").write.mode("errorifexists").parquet(rejected_folder)
    accepted_summary = summary.filter(F.col("ok")).drop("ok")
    traffic = logs.traffic_from_ip_browser(accepted_summary)
    browsers = logs.browsers_from_ip_browser(accepted_summary)
    totals = summary.groupBy("ok").agg(F.sum("requests").alias("n")).collect()
    accepted = sum(r["n"] for r in totals if r["ok"])
    rejected_in_summary = sum(r["n"] for r in totals if not r["ok"])

    # Both counts come cheaply: Parquet keeps row counts in its footers.
    n_lines = lines.count()
    n_rejected = spark.read.parquet(rejected_folder).count()
    if accepted + n_rejected != n_lines or n_rejected != rejected_in_summary:
        raise ReconciliationError(
            f"lines read {n_lines} != accepted {accepted} + rejected {n_rejected} "
            f"(summary rejected {rejected_in_summary})"
        )
    delimited_sink(traffic, folder, sep=",", stamp="", columns=["ip", "total_bytes", "avg_bytes"],
                   key=["ip"], single_file=single_file)
    delimited_sink(browsers, browsers_folder, sep=":", stamp="", key=["browser"], single_file=single_file)
    return AccessLogReport(folder, browsers_folder, rejected_folder, n_lines, accepted, n_rejected, traffic, browsers)


def _count_report(spark: SparkSession, counts: DataFrame, key: str, prefix: str, stamp: str | None,
                  single_file: bool) -> tuple[str, DataFrame]:
    folder = delimited_sink(counts, prefix, sep="\t", stamp=stamp if stamp is not None else epoch_millis_stamp(),
                            columns=[key, "occurrences"], key=[key], single_file=single_file)
    # Tokens hold no tab, CR or LF, so each written line splits back exactly
    # at its last tab.
    count = F.substring_index(F.col("value"), "\t", -1)
    back = spark.read.text(folder).select(
        F.expr("substring(value, 1, length(value) - length(substring_index(value, '\\t', -1)) - 1)").alias(key),
        count.cast("bigint").alias("occurrences"),
    )
    return folder, back


def word_count_report(spark: SparkSession, input_path: str, prefix: str, stamp: str | None = None,
                      as_text: bool = False, single_file: bool = True) -> tuple[str, DataFrame]:
    """Runs the word-count job; returns the folder and the counts read back."""
    lines = _read_lines(spark, input_path, as_text, [])
    return _count_report(spark, text.word_count(lines), "word", prefix, stamp, single_file)


def number_count_report(spark: SparkSession, input_path: str, prefix: str, stamp: str | None = None,
                        as_text: bool = False, single_file: bool = True) -> tuple[str, DataFrame]:
    """Runs the number-count job; returns the folder and the counts read back."""
    lines = _read_lines(spark, input_path, as_text, [])
    return _count_report(spark, text.number_count(lines), "number", prefix, stamp, single_file)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logloom-jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["access-log-report", "word-count-report", "number-count-report"])
    parser.add_argument("input")
    parser.add_argument("prefix")
    parser.add_argument("--text", action="store_true", help="input is text files, not a Parquet table")
    parser.add_argument("--part-files", action="store_true",
                        help="write ordered part files instead of one report file")
    args = parser.parse_args(argv)
    single = not args.part_files
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=args.job)
    try:
        if args.job == "access-log-report":
            rep = access_log_report(spark, args.input, args.prefix, as_text=args.text, single_file=single)
            print(f"report: {rep.folder}")
            print(f"requests per browser family: {rep.browsers_folder}")
            print(f"rejected lines: {rep.rejected_folder}")
        elif args.job == "word-count-report":
            folder, _ = word_count_report(spark, args.input, args.prefix, as_text=args.text, single_file=single)
            print(f"report: {folder}")
        else:
            folder, _ = number_count_report(spark, args.input, args.prefix, as_text=args.text, single_file=single)
            print(f"report: {folder}")
    except Exception as exc:
        print(f"{args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
