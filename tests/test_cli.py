"""The properties-file entry point."""

from __future__ import annotations

import os

import pytest

from tradewind.__main__ import build_app, read_properties


def test_read_properties(work_dir):
    path = os.path.join(work_dir, "app.properties")
    with open(path, "w", encoding="utf-8") as f:
        f.write("# comment\ninputTopicName=market-data-input\nmaxOffsetsPerTrigger = 10000\n"
                "outputMode:jdbc\n\n! other comment\nurl=jdbc:mysql://localhost:3306/db\n")
    assert read_properties(path) == {
        "inputTopicName": "market-data-input",
        "maxOffsetsPerTrigger": "10000",
        "outputMode": "jdbc",
        "url": "jdbc:mysql://localhost:3306/db",
    }


def test_unknown_mode_rejected_before_any_source(spark):
    with pytest.raises(ValueError, match="unknown output mode"):
        build_app(spark, {"outputMode": "console", "inputTopicName": "t"})
