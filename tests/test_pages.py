"""How page bodies are dealt to tasks."""

from pyspark.sql import functions as F

from schedkit.operators.links import extract_links
from schedkit.sources.pages import current_pages


def test_pages_of_one_file_are_parsed_in_many_tasks(spark, store):
    noise = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_600)), lambda i: F.sha2(F.concat_ws("-", "fetch_id", i), 256)), "")
    pages = spark.range(160).select(
        F.col("id").alias("fetch_id"), F.concat(F.lit("https://site.example/"), "id").alias("url"),
        F.lit(1).cast("long").alias("edition_id"), F.lit("2020-01-01").cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"))
    pages.withColumn("html", F.concat(F.lit("<p>"), noise, F.lit("</p><a href='/x'>x</a>"))).coalesce(1).write.parquet(f"{store}/pages")
    links = extract_links(current_pages(spark.read.parquet(f"{store}/pages")), keep=["fetch_id"])
    tasks = links.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 160 and len(tasks) >= 6
