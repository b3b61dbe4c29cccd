"""Simulate executor loss by discarding part of every shuffle's output."""

import random

from py4j.protocol import Py4JJavaError


def lose_shuffle_outputs(spark, fraction=0.5, seed=0):
    """Unregister a fraction of map outputs to force recomputation, and return the number lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    rng, num_lost = random.Random(seed), 0
    shuffles = tracker.shuffleStatuses().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        shuffle_id, num_maps = shuffle._1(), len(shuffle._2().mapStatuses())
        for map_index in (i for i in range(num_maps) if rng.random() < fraction):
            try:
                tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
            except Py4JJavaError:
                # Spark has cleaned this shuffle up in the meantime.
                break
            num_lost += 1
    return num_lost
