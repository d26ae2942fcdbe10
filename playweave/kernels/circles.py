"""Community detection by label propagation over the blocks of the rating matrix.

Each id joins the community (``circle``) where its neighbor count most exceeds the count expected
from the community's size (Barber and Clark, 2009). Without this correction, a popular track would
merge all ids into one community.
"""

import numpy as np
import pyarrow as pa

from playweave.kernels.arrays import as_numpy
from playweave.kernels.bands import CIRCLES, FactorBlock, build_messages, received

MEMBER_SCHEMA = pa.schema(
    {"idx": "int64", "circle": "int64", "pairs": "int32", "lead": "float64"}
)


def announce(band: FactorBlock, members: pa.Table) -> pa.Table:
    """Build messages that send the community label of each id in a block to the opposite side."""
    labels = as_numpy(members.sort_by("idx")["circle"])
    return build_messages(
        band.number, CIRCLES, band.routes["band"], labels[band.routes["row"]]
    )


def pass_on(band: FactorBlock, inbox: pa.Table) -> pa.Table:
    """Update a block's labels from incoming messages and build those for the opposite side."""
    return announce(band, choose_circles(band, inbox))


def choose_circles(band: FactorBlock, inbox: pa.Table) -> pa.Table:
    """Assign each id a community (``circle``) and its neighbor count above expectation (``lead``).

    Heavy (high-degree) ids receive no neighbor labels and keep their own id as the label.
    """
    ids = band.ids["idx"].copy()
    degrees = band.ids["pairs"].copy()
    unique_labels, label_codes = np.unique(
        received(inbox, CIRCLES, np.dtype("i8")), return_inverse=True
    )
    edge_rows = np.repeat(np.arange(len(ids)), degrees)
    edge_labels = label_codes[band.pairs["place"]]
    row_label_keys, label_counts = np.unique(
        edge_rows * len(unique_labels) + edge_labels, return_counts=True
    )
    rows, candidates = np.divmod(row_label_keys, len(unique_labels))
    gains = label_counts - degrees[rows] * np.bincount(edge_labels)[candidates] / len(
        edge_labels
    )
    labels = ids.copy()
    best_gains = np.zeros(len(ids))
    np.maximum.at(best_gains, rows, gains)
    best_idx = np.flatnonzero(gains == best_gains[rows])
    assigned_rows, first_idx = np.unique(rows[best_idx], return_index=True)
    labels[assigned_rows] = unique_labels[candidates[best_idx[first_idx]]]
    return pa.table([ids, labels, degrees, best_gains], MEMBER_SCHEMA)
