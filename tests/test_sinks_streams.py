"""Deliveries to the stores, and streaming jobs compared with batch."""

import json
import os

import brute
import pytest

from fxtide.plans import jobs


class Refuse:
    """A made-up store that answers every request with one fixed response."""

    def __init__(self, status, text=""):
        self.status, self.text = status, text

    def __call__(self, url, headers, body):
        return self.status, self.text


def test_archive_writes_every_line(spark, small_dir, scratch):
    out = scratch + "/text"
    lines = jobs.archive_tick_text(spark, small_dir, out)
    written = sorted(r["value"] for r in spark.read.text(out).collect())
    assert written == sorted(r["line"] for r in lines.collect())


def test_publish_writes_message_shaped_rows(spark, small_dir, scratch):
    out = scratch + "/topic"
    msgs = jobs.publish_rate_messages(spark, small_dir, out_dir=out)
    landed = spark.read.parquet(out)
    assert landed.count() == msgs.count()
    assert set(landed.columns) == {"key", "value", "topic"}
