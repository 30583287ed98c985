import mmap
from pathlib import Path

import numpy as np

from tellerhouse.llm.runtime import release_unused_memory


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_unused_memory_reduces_rss_of_fragmented_heap():
    arrays = [np.ones(1 << 15, np.uint8) for _ in range(4000)]
    rss_before = get_rss_bytes()
    arrays = arrays[::-100]
    release_unused_memory()
    assert rss_before - get_rss_bytes() > 64 << 20
    assert all(array.all() for array in arrays)
