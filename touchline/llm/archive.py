"""A content-addressed store of WARC records. Payloads are deduplicated by SHA-256 and headers are stored verbatim."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.warc import RECORD_END, extract_warc_field
from touchline.operators.lookup import LookupTable, adaptive_skew_join
from touchline.scratch import materialize, scope
from touchline.sources import files


@dataclass(frozen=True)
class ContentArchive:
    """An archive backed by the Parquet tables `headers` and `payloads` in a folder. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def add(self, records: DataFrame) -> None:
        """Append records with `header` and `payload` columns, e.g. from `build_warc_records` or `read_warc_files`.

        Payload digests are recomputed rather than trusted, and new payloads with the same digest are compared byte by
        byte. Headers are not deduplicated. Null headers and payloads are treated as empty, other columns are ignored,
        and empty input still produces a readable archive. Headers are written last, so a failed call never leaves a
        record without its payload.
        """
        hashed_df = records.selectExpr(
            "nvl(header, X'') AS header", "nvl(payload, X'') AS payload"
        ).withColumns(
            {
                "has_payload": F.octet_length("payload") > 0,
                "digest": F.sha2("payload", 256),
            }
        )
        declared_digest = F.regexp_extract(
            extract_warc_field(F.col("header"), "WARC-Payload-Digest"),
            "^sha256:([0-9a-f]{64})$",
            1,
        )
        is_revisit = ~F.col("has_payload") & (
            extract_warc_field(F.col("header"), "WARC-Type") == "revisit"
        )
        content_digest = F.when(is_revisit, declared_digest).otherwise(F.col("digest"))
        with scope(self.spark):
            headers_df = materialize(
                hashed_df.select(
                    "header", "has_payload", "digest", content_digest.alias("meant")
                )
            )
            payloads_df = self._new_payloads(
                hashed_df.select("digest", "payload"), headers_df.select("digest")
            )
            payloads_df.write.parquet(
                f"{self.folder}/payloads", mode="append", compression="zstd"
            )
            output_headers_df = headers_df.selectExpr(
                "header", "has_payload", "meant AS digest"
            )
            output_headers_df.write.parquet(
                f"{self.folder}/headers", mode="append", compression="zstd"
            )

    def headers(self) -> DataFrame:
        """Read each record's original `header`, content `digest` and `has_payload` flag."""
        schema = "header binary, has_payload boolean, digest string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/headers")

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("digest string, payload binary").parquet(
            f"{self.folder}/payloads"
        )

    def records(self) -> DataFrame:
        """Reconstruct each original `header`, `payload` and full `record`, along with its resolved `content`.

        `content` is the record's payload or, for a revisit, the payload it references by SHA-256 (null if not stored).
        Reading fails if a payload no longer matches its digest, or if a record's own payload is missing.
        """
        corruption_error = F.raise_error(
            F.concat(F.lit("Damaged payload in the archive: "), "digest")
        )
        verified_payload = F.when(
            F.sha2("payload", 256) == F.col("digest"), F.col("payload")
        ).otherwise(corruption_error)
        stored_df = self.payloads().select("digest", verified_payload.alias("stored"))
        missing_error_sql = (
            "raise_error(concat('Payload missing from the archive: ', digest))"
        )
        return (
            adaptive_skew_join(self.headers(), stored_df, "digest", "left")
            .selectExpr(
                "*",
                f"if(has_payload AND stored IS NULL, {missing_error_sql}, stored) AS content",
            )
            .selectExpr("header", "if(has_payload, content, X'') AS payload", "content")
            .withColumn(
                "record", F.concat("header", "payload", F.lit(RECORD_END.encode()))
            )
        )

    def _new_payloads(self, payloads: DataFrame, digests: DataFrame) -> DataFrame:
        """Return one row per digest not yet stored. Payloads that occur only once skip the deduplication shuffle."""
        all_digests_df = digests.withColumn("is_stored", F.lit(False))
        if files.exists(self.spark, f"{self.folder}/payloads"):
            all_digests_df = all_digests_df.unionByName(
                self.payloads().selectExpr("digest", "true AS is_stored")
            )
        counts_df = all_digests_df.groupBy("digest").agg(
            F.count("*").alias("count"), F.bool_or("is_stored").alias("is_stored")
        )
        duplicate_digests = LookupTable.of(counts_df.filter("count > 1").drop("count"))
        collision_error_sql = (
            "raise_error(concat('Different payloads share the digest ', digest))"
        )
        deduplicated_df = (
            duplicate_digests.attach(payloads, "digest")
            .filter("NOT is_stored")
            .distinct()
            .groupBy("digest")
            .agg(
                F.expr(
                    f"if(count(*) = 1, first(payload), {collision_error_sql}) AS payload"
                )
            )
        )
        return duplicate_digests.attach(payloads, "digest", "left_anti").unionByName(
            deduplicated_df
        )
