"""Models of bounded size for every task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Broadcast a model together with its class; the result unpacks it inside a task.

    An array needs no class, so a Python worker holds it once instead of packed and
    unpacked. Its tasks share it and must not change it.
    """
    return _loader(_broadcast(spark, model), model)


@contextmanager
def lend(spark: SparkSession, model: Any) -> Iterator[Callable[[], Any]]:
    """Like ``share``, for jobs that end within the block: the copies on the disks of driver and executors go with it."""
    sent = _broadcast(spark, model)
    try:
        yield _loader(sent, model)
    finally:
        sent.destroy()


class _Filled:
    """An array that is pickled without its zeros and comes back as a plain array: every executor keeps the pickle on disk."""

    def __init__(self, array: np.ndarray) -> None:
        self.array = array

    def __reduce__(self) -> tuple:
        at = np.flatnonzero(self.array)
        if 2 * len(at) > self.array.size:
            return np.asarray, (self.array,)
        return _with_zeros, (self.array.shape, at, self.array.reshape(-1)[at])


def _with_zeros(shape: tuple[int, ...], at: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros(shape, values.dtype)
    out.reshape(-1)[at] = values
    return out


def _broadcast(spark: SparkSession, model: Any) -> Broadcast:
    return spark.sparkContext.broadcast(_Filled(model) if isinstance(model, np.ndarray) else cloudpickle.dumps(model))


def _loader(sent: Broadcast, model: Any) -> Callable[[], Any]:
    if isinstance(model, np.ndarray):
        return lambda: sent.value
    return lambda: pickle.loads(sent.value)
