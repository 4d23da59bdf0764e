"""Terms of the quality classifier."""

from __future__ import annotations

import pyarrow as pa
import pytest

from vacantia.llm.quality import term_counts


def test_repeats_count_wherever_they_stand():
    """The texts are made up: 1,000 different words, and 200 of them followed by 800 repeats of four."""
    clean = [f"w{i}" for i in range(1000)]
    texts = [clean, clean[:200] + ["a", "b", "c", "d"] * 200, ["a", "b", "c", "d"] * 200 + clean[:200], clean[:150] + clean[:50], ["one"]]
    shares = [float(terms[-1]) ** 2 for terms in term_counts(pa.array([" ".join(t).encode() for t in texts]))]
    assert shares == pytest.approx([0, 0.8 * 0.98, 0.8 * 0.98, 0.25, 0], abs=1e-6)
