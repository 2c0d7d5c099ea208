"""Utilities to limit driver memory usage across hundreds of consecutive Spark jobs.

A finished job's plans and broadcasts stay in memory until both Python and the JVM run garbage collection, and the
JVM tends to grow its heap instead. Arrow and the C allocator also retain freed memory, such as the JIT compiler's
working memory. None of it is in use, but all of it counts against a container's memory limit.
"""

import gc
import logging
import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Minimum interval for releasing memory between jobs, since each release briefly pauses the JVM.
RELEASE_SECONDS = 5

_next_release: ContextVar[float] = ContextVar("next_release", default=math.inf)


@contextmanager
def releasing_memory(spark: SparkSession) -> Iterator[None]:
    """Release unused memory as the block materializes intermediate tables, and once more when it completes."""
    token = _next_release.set(time.monotonic() + RELEASE_SECONDS)
    try:
        yield
    finally:
        _next_release.reset(token)
    release_memory(spark)


def release_if_due(spark: SparkSession) -> None:
    """Release memory if the interval has elapsed. Call between jobs; a no-op outside :func:`releasing_memory`."""
    if time.monotonic() >= _next_release.get():
        release_memory(spark)
        _next_release.set(time.monotonic() + RELEASE_SECONDS)


def release_memory(spark: SparkSession) -> None:
    """Release unused memory to the OS. Python GC runs first because Python objects hold references to JVM objects."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    spark._jvm.System.gc()
    try:
        _trim_native_heap(spark)
    except Py4JError:
        logger.debug("This JVM cannot trim its native heap.", exc_info=True)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd <pid> System.trim_native_heap``.

    Uses reflection because Py4J can only access MBeans through the ``MBeanServer`` interface.
    """
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
    )
