"""Run many small matrix jobs in parallel on the driver."""

import ctypes
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from numpy.linalg import lapack_lite

SMALL_MATRIX_THRESHOLD = 1024

_POOL_LOCK = threading.Lock()


@contextmanager
def matrix_jobs(width: int) -> Iterator[Callable]:
    """Yield the fastest ``map`` implementation for independent jobs on square matrices of the given ``width``.

    OpenBLAS parallelizes every product across all cores. For small matrices, one job per core is at least twice as
    fast, so OpenBLAS is limited to one thread in this context. With large matrices or another BLAS, jobs run serially.
    """
    blas = ctypes.CDLL(lapack_lite.__file__)
    get_threads, set_threads = (
        getattr(blas, f"scipy_openblas_{verb}_num_threads64_", None)
        for verb in ("get", "set")
    )
    if width > SMALL_MATRIX_THRESHOLD or not set_threads:
        yield map
        return
    with _POOL_LOCK:
        original_threads = get_threads()
        set_threads(1)
        try:
            with ThreadPoolExecutor(original_threads) as pool:
                yield pool.map
        finally:
            set_threads(original_threads)
