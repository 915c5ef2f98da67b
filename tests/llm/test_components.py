"""Connected components: the reduction that each task makes, on random links."""

import numpy as np
import pytest

from ratewise.llm.components import stars


def smallest_reachable(links):
    """Every node's smallest reachable node, by passing labels on until none changes."""
    label = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for one, other in links:
            least = min(label[one], label[other])
            if label[one] != least or label[other] != least:
                label[one] = label[other] = least
                changed = True
    return label


@pytest.mark.parametrize("seed", range(20))
def test_stars_keep_components(seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(-20, 40, (2, draw.integers(1, 60))) * 7
    leaves, roots = stars(a, b)
    expected = smallest_reachable(list(zip(a.tolist(), b.tolist(), strict=True)))
    assert dict(zip(leaves.tolist(), roots.tolist(), strict=True)) == {k: v for k, v in expected.items() if k != v}


def test_no_links():
    none = np.zeros(0, dtype=np.int64)
    assert [len(side) for side in stars(none, none)] == [0, 0]
