from unittest.mock import Mock

from holdfast.session import storage_bytes


def test_storage_bytes_excludes_driver_memory_on_a_cluster(spark):
    context = spark.sparkContext._jsc.sc()
    [driver] = context.statusTracker().getExecutorInfos()
    assert storage_bytes(spark) == driver.totalOnHeapStorageMemory()

    # Mock a cluster consisting of the local driver and one executor on the same host.
    executor = Mock(
        host=driver.host,
        port=lambda: driver.port() + 1,
        totalOnHeapStorageMemory=lambda: 70,
    )
    cluster_context = Mock(env=context.env, isLocal=lambda: False)
    cluster_context.statusTracker().getExecutorInfos.return_value = [driver, executor]
    session = Mock()
    session.sparkContext._jsc.sc.return_value = cluster_context
    assert storage_bytes(session) == 70
