"""JVM-backed functions: streaming aggregates and wrappers for libraries such as Apache Avro and Jackson.

The adapters are the Java source files in this package. They are compiled on first use with Spark's bundled Janino
compiler, so they cannot use generics or lambdas.
"""

from __future__ import annotations

import hashlib
import zipfile
from importlib import resources
from pathlib import Path
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

_INSTALLED_ADAPTERS: dict[tuple[str, str], JavaObject] = {}
_INSTALL_LOCK = Lock()


def install_adapter(spark: SparkSession, adapter: str) -> JavaObject:
    """Compile an adapter and ship it to the executors once per application, then return its class.

    Must be called before a streaming query starts. The JAR is served from Spark's own dependency directory because
    executors may fetch it at any time, so it must not be stored where a retention policy could delete it.
    """
    cache_key = spark.sparkContext.applicationId, adapter
    with _INSTALL_LOCK:
        if cache_key not in _INSTALLED_ADAPTERS:
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                resources.files(__package__).joinpath(f"{adapter}.java").read_text()
            )
            jar_path = Path(SparkFiles.getRootDirectory(), "millrace", f"{adapter}.jar")
            jar_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(jar_path, "w") as archive:
                for class_name, bytecode in compiler.getBytecodes().items():
                    archive.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
            spark._jsc.addJar(jar_path.absolute().as_uri())
            _INSTALLED_ADAPTERS[cache_key] = compiler.getClassLoader().loadClass(
                f"millrace.{adapter}"
            )
    return _INSTALLED_ADAPTERS[cache_key]


def register(
    spark: SparkSession, adapter: str, return_type: DataType, *setup_calls: tuple
) -> str:
    """Register an adapter as a session UDF and return its name. Each setup call is a ``(method, *args)`` tuple."""
    name, udf = _create_named_instance(spark, adapter, setup_calls)
    spark._jsparkSession.udf().register(
        name, udf, spark._jsparkSession.parseDataType(return_type.json())
    )
    return name


def register_aggregate(spark: SparkSession, adapter: str, *setup_calls: tuple) -> str:
    """Like ``register``, but for a UDAF, which declares its own return type."""
    name, udaf = _create_named_instance(spark, adapter, setup_calls)
    spark._jsparkSession.udf().register(name, udaf)
    return name


def _create_named_instance(
    spark: SparkSession, adapter: str, setup_calls: tuple[tuple, ...]
) -> tuple[str, JavaObject]:
    instance = install_adapter(spark, adapter).newInstance()
    for method, *args in setup_calls:
        getattr(instance, method)(*args)
    return (
        f"{adapter}_{hashlib.sha256(repr(setup_calls).encode()).hexdigest()[:16]}",
        instance,
    )
