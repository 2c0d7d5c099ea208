"""Releasing what finished jobs leave behind in the submitting process."""

import logging
import re
from pathlib import Path

from py4j.protocol import Py4JError

from trendmood import memory
from trendmood.workspace import materialize


def test_freed_native_memory_goes_back_to_the_operating_system(spark, caplog):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_bytes = 100_000
    status = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")

    def resident_bytes() -> int:
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status.read_text())[1])

    allocate = platform.allocateMemory
    copy = platform.copyMemory
    free = platform.freeMemory
    blocks = [allocate(block_bytes) for _ in range(1000)]
    for block in blocks:
        copy(None, blocks[0], None, block, block_bytes)
    # With blocks in use between them, the C library keeps the freed ones.
    in_use = blocks[19::20]
    for block in set(blocks) - set(in_use):
        free(block)

    before = resident_bytes()
    with caplog.at_level(logging.DEBUG, memory.__name__):
        memory.release_memory(spark)
    released = before - resident_bytes()
    for block in in_use:
        free(block)
    assert released > 500 * block_bytes
    assert "cannot trim" not in caplog.text


def test_stored_tables_release_memory_only_inside_the_block_and_when_due(
    spark, monkeypatch
):
    releases = []
    monkeypatch.setattr(memory, "release_memory", releases.append)
    for seconds, n_releases in ((0, 3), (3600, 1)):
        releases.clear()
        monkeypatch.setattr(memory, "RELEASE_SECONDS", seconds)
        with memory.releasing_memory(spark):
            rows = materialize(materialize(spark.range(5)))
        assert materialize(rows).count() == 5
        assert len(releases) == n_releases


def test_a_jvm_that_cannot_trim_still_runs_the_job(spark, monkeypatch):
    def unsupported(_):
        raise Py4JError("No such operation")

    monkeypatch.setattr(memory, "_trim_native_heap", unsupported)
    with memory.releasing_memory(spark):
        rows = materialize(spark.range(5))
    assert rows.count() == 5
