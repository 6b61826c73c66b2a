"""Keep driver memory usage roughly constant across the steps of a long job.

Query planning leaves garbage on the JVM heap and in its native allocator. The JVM tends not to
return either to the OS, so driver memory grows with the number of steps regardless of data size.
"""

import gc
import logging
import threading
import time

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Throttle releases, since each one pauses the JVM for a few tenths of a second.
SECONDS_BETWEEN_RELEASES = 5

logger = logging.getLogger(__name__)

_lock = threading.Lock()
_released_at = time.monotonic()


def release_memory(spark: SparkSession) -> None:
    """Release unused driver memory to the OS, unless a release ran recently.

    This also lets Spark delete the shuffle files of completed steps, which it does only after a
    garbage collection.
    """
    global _released_at
    with _lock:
        if time.monotonic() - _released_at < SECONDS_BETWEEN_RELEASES:
            return
        gc.collect()
        spark._jvm.System.gc()
        _trim_native_heap(spark.sparkContext)
        _released_at = time.monotonic()


def _trim_native_heap(context: SparkContext) -> None:
    """Run the equivalent of `jcmd <pid> System.trim_native_heap` if the JVM supports it."""
    jvm = context._jvm
    try:
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        arguments = context._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # Use reflection: Py4J cannot call `mbean_server` directly, as its class is JDK-internal.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        logger.debug("%s", invoke_method.invoke(mbean_server, arguments))
    except Py4JError as error:
        logger.debug("This JVM cannot trim its native heap: %s", error)
