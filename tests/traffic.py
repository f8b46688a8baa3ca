"""Measure a job's shuffle and output bytes from a Spark event log recorded while it runs."""

import json
import random
import string
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import make_listing, update

LISTING_COUNT = 4000
WEBSITE_BYTES = LISTING_COUNT * 500


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of ``shuffled`` and ``written`` bytes, populated when the ``with`` block exits."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    io_bytes = Counter()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield io_bytes
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            io_bytes["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            io_bytes["written"] += metrics["Output Metrics"]["Bytes Written"]


def random_text(seed: object, length: int) -> str:
    """Generate seeded random text that shuffle compression cannot shrink."""
    return "".join(
        random.Random(f"{seed} {length}").choices(string.ascii_lowercase, k=length)
    )


def wide_listings() -> list[dict]:
    """Build listings whose websites total about ``WEBSITE_BYTES`` and dominate the data size."""
    length = WEBSITE_BYTES // LISTING_COUNT
    return [
        make_listing(n, random_text(n, 12), website=f"{random_text(n, length)}.example")
        for n in range(LISTING_COUNT)
    ]


def price_increase_updates() -> list[dict]:
    """Build price updates for the first 210 tools in ``wide_listings``, spread over three months."""
    return [
        update(n, random_text(n, 12), f"0{n % 3 + 1}-01 00:00", starting=30.0)
        for n in range(210)
    ]
