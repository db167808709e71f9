from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from loadlens.models.expansions import KernelMap, with_intercept
from loadlens.operators.blocks import Block
from tests.support import assert_close

ROWS = 40_000


class PassCountingBlocks:
    """In-process stub holding a single block. ``passes`` counts data passes, keyed by the number of rows read."""

    def __init__(self, block, passes):
        self.block, self.passes = block, passes

    def reduce(self, map_fn, merge=None):
        self.passes[len(self.block.ids)] += 1
        return map_fn(self.block)

    def converted(self, convert):
        return PassCountingBlocks(convert(self.block), self.passes)


def make_nonlinear_examples(classify):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(ROWS, 3))
    y = np.sin(2 * x[:, 0]) + x[:, 1] * x[:, 2] + rng.exponential(0.5, ROWS)
    block = Block(
        0,
        np.arange(ROWS),
        x,
        (y > 1.5).astype(float) if classify else y,
        np.ones((ROWS, 1), np.int8),
    )
    class_counts = (
        np.bincount(block.y.astype(int))[None] if classify else np.array([[ROWS]])
    )
    sizes = {"training_rows": ROWS, "width": 3, "fits": 1, "class_count": 2 * classify}
    return SimpleNamespace(
        blocks=PassCountingBlocks(block, Counter()), class_weights=class_counts, **sizes
    )


def test_design_matrix_contains_intercept_and_kernel_features():
    x = np.vstack([np.random.default_rng(2).normal(size=(3000, 3)), [[500.0, 0, 0]]])
    kernel = KernelMap(x[:20], 1 / 3)
    design = np.empty((len(x), 21))
    kernel.write_design(x, design)
    assert_close(design, with_intercept(kernel(x)), rtol=1e-12, atol=0)
