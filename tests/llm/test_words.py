"""Tests for word splitting and hashing against a naive reference, and for running kernels on batches."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.support import split_words
from tests.support import assert_rows_equal
from tillhouse.llm.arrays import sliding_minimum, rolling_hashes
from tillhouse.llm.batches import map_groups
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.words import Words

fast_settings = settings(deadline=None, database=None, max_examples=150)
text_lists = st.lists(
    st.none() | st.text("aaaab\0é😀\u00a0 \t\n\v\f\r", max_size=40), max_size=6
)


@fast_settings
@given(text_lists)
def test_words_and_hashes_match_regex_reference(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    distinct_words, indices = words.distinct()
    assert distinct_words.take(indices).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@fast_settings
@given(st.lists(st.sampled_from("ab"), max_size=30), st.integers(1, 7))
def test_rolling_hashes_match_iff_windows_are_equal(letters, width):
    words = Words(pa.array([" ".join(letters)]))
    hashes, (starts, _) = words.hashes(), words.windows(width)
    window_hashes = rolling_hashes(hashes, starts, width).tolist()
    windows = [tuple(letters[start : start + width]) for start in starts]
    assert (
        len(set(window_hashes))
        == len(set(windows))
        == len(set(zip(window_hashes, windows)))
    )
    assert list(sliding_minimum(hashes, width)) == [
        min(hashes[start : start + width]) for start in starts
    ]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    df = spark.range(100, numPartitions=2).select(F.floor(F.sqrt("id")).alias("key"))
    group_sizes = map_groups(
        df,
        ["key"],
        lambda offsets, keys: (keys.take(offsets[:-1]), np.diff(offsets)),
        "key long, size long",
    )
    assert_rows_equal(group_sizes, [(key, 2 * key + 1) for key in range(10)])


def test_pickled_kernel_runs_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a']))[1])"
    pickled_kernel = cloudpickle.dumps(Similarity().sets)
    isolated_command = [sys.executable, "-I", "-B", "-c", script]
    stdout = subprocess.check_output(
        isolated_command, input=pickled_kernel, cwd=tmp_path
    )
    assert stdout.strip() == b"[0 1]"
