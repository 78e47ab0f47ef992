"""Jobs over passages that readers have reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.reviews import locate_findings, settle_reviews
from tallyline.session import work_dir
from tallyline.sinks.text import write_table
from tallyline.sources.tables import read_table


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected secrets with the passage itself, its votes and the label that its readers settled on.

    The findings are stored as a table; those that lie outside their text go to a second one, with the reason.
    """
    base = work_dir(spark, "secret_findings")
    settled = settle_reviews(read_table(spark, data_dir, "finding_reviews"))
    located = locate_findings(settled, read_table(spark, data_dir, "review_texts")).checkpoint()
    write_table(located.filter(F.col("reason").isNotNull()).drop("found"), f"{base}/quarantine")
    findings = located.filter(F.col("reason").isNull())
    path = write_table(findings.select("doc_id", "start", "length", "found", "n_secret", "n_harmless", "is_secret"), f"{base}/findings")
    return spark.read.parquet(path)


SECRET_FINDINGS_SQL = """
WITH last AS (SELECT doc_id, start, length, reader, is_secret FROM finding_reviews
              QUALIFY row_number() OVER (PARTITION BY doc_id, start, length, reader ORDER BY reviewed_at DESC) = 1),
votes AS (SELECT doc_id, start, length, count(*) FILTER (WHERE is_secret) AS n_secret, count(*) FILTER (WHERE NOT is_secret) AS n_harmless
          FROM last GROUP BY ALL)
SELECT doc_id, start, length, substring(text, start + 1, length) AS found, n_secret, n_harmless,
       CASE WHEN n_secret <> n_harmless THEN n_secret > n_harmless END AS is_secret
FROM votes JOIN review_texts USING (doc_id)
WHERE start >= 0 AND length >= 1 AND start::BIGINT + length <= length(text)
"""
