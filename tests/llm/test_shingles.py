import tracemalloc

import numpy as np
import pyarrow as pa

from lapsewise.llm import shingles
from tests.llm.corpus import generate_text


def test_block_shingles_are_complete_with_bounded_peak_memory():
    texts = pa.array(
        ["", "two words", *(generate_text(seed, 400) for seed in range(100))] * 15
    )
    tracemalloc.start()
    block = shingles._BlockShingles.of(pa.table({"text": texts}), 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    hashes, offsets = shingles.shingle_hashes(texts, 5)
    shingle_sets = list(map(np.unique, np.split(hashes, offsets[1:-1])))
    assert np.array_equal(block.distinct[block.shingle], np.concatenate(shingle_sets))
    assert np.bincount(block.text).tolist() == list(map(len, shingle_sets))
    assert peak_bytes < 5 * hashes.nbytes


def test_deduplicates_texts_across_batches_within_task():
    batches = (
        pa.record_batch({"text": ["copy", text, "copy"]}) for text in ("a", "", "copy")
    )
    deduplicated = pa.Table.from_batches(shingles._deduplicate_texts(batches))
    assert deduplicated["text"].to_pylist() == ["copy", "a", ""]
