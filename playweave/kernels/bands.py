"""Blocks of the ALS rating matrix and the binary messages exchanged between them."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from playweave.kernels.arrays import as_matrix, as_numpy, as_vector_array
from playweave.kernels.compact import pack_vectors, packed_vector_size, unpack_vectors
from playweave.kernels.least_squares import LeastSquaresSolver, partial_systems

# Message types: neighbor factor vectors, their partial Gram matrix, partial normal equations for a
# heavy (high-degree) id, or neighbor community labels.
VECTORS, GRAM, SYSTEM, CIRCLES = range(4)
MESSAGE_SCHEMA = pa.schema(
    {"band": "int32", "sender": "int32", "kind": "int32", "data": "binary"}
)
RECORD_DTYPES = {
    "ids": np.dtype([("idx", "i8"), ("pairs", "i4")]),
    "pairs": np.dtype([("place", "i4"), ("rating", "f4")]),
    "routes": np.dtype([("band", "i4"), ("row", "i4")]),
    "shares": np.dtype(
        [("band", "i4"), ("partner", "i8"), ("row", "i4"), ("rating", "f4")]
    ),
}
ELEMENTS_PER_BATCH = 2**17


class FactorBlock(NamedTuple):
    """A block's sorted ``ids`` and their rating ``pairs``, which index into the received vectors.

    ``routes`` lists the factor rows needed by each block on the opposite side. Sender and receiver
    agree on the order, so vectors are sent without ids. ``shares`` holds the block's ratings with
    heavy (high-degree) neighbors.
    """

    number: int
    ids: np.ndarray
    pairs: np.ndarray
    routes: np.ndarray
    shares: np.ndarray

    @classmethod
    def unpack(cls, row: pa.Table) -> Self:
        arrays = (
            np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in RECORD_DTYPES.items()
        )
        return cls(row[0][0].as_py(), *arrays)


def partial_system_dtype(rank: int) -> np.dtype:
    """Return the dtype of a heavy id's partial system. The upper triangle is zero to compress."""
    return np.dtype([("idx", "i8"), ("system", "f8", (rank + 1, rank))])


def pack_band(rows: pa.Table) -> pa.Table:
    """Serialize a :class:`FactorBlock` as one row. A heavy id's ratings only route its vector."""
    rows = rows.sort_by([("idx", "ascending"), ("partner", "ascending")])
    neighbors = as_numpy(rows["partner"])
    ratings = as_numpy(rows["rating"])
    neighbor_blocks = as_numpy(rows["partner_band"]).astype(np.int64)
    is_light = ~as_numpy(rows["is_heavy"])
    neighbor_is_heavy = as_numpy(rows["partner_is_heavy"])
    ids, local_idx = np.unique(as_numpy(rows["idx"]), return_inverse=True)
    _, neighbor_idx = np.unique(
        (neighbor_blocks * (neighbors.max() + 1) + neighbors)[is_light],
        return_inverse=True,
    )
    heavy_rows = np.flatnonzero(neighbor_is_heavy)[
        np.argsort(neighbors[neighbor_is_heavy], kind="stable")
    ]
    fields = {
        "ids": (ids, np.bincount(local_idx[is_light], minlength=len(ids))),
        "pairs": (neighbor_idx, ratings[is_light]),
        "routes": np.divmod(
            np.unique((neighbor_blocks * len(ids) + local_idx)[~neighbor_is_heavy]),
            len(ids),
        ),
        "shares": (
            neighbor_blocks[heavy_rows],
            neighbors[heavy_rows],
            local_idx[heavy_rows],
            ratings[heavy_rows],
        ),
    }
    packed = {
        name: [np.rec.fromarrays(fields[name], RECORD_DTYPES[name]).tobytes()]
        for name in RECORD_DTYPES
    }
    return pa.table({"band": rows["band"][:1], **packed})


@dataclass(frozen=True)
class FactorBlockSolver:
    width: int
    alpha: float
    regularization: float
    nonnegative: bool

    def hand_out(
        self, block: FactorBlock, factors: pa.Table, gram_to: range
    ) -> pa.Table:
        """Build outgoing messages from a block's stored ``idx`` and ``vector`` rows."""
        vectors = as_matrix(factors.sort_by("idx")["vector"]).astype(np.float32)
        return self._outbox(block, vectors, gram_to)

    def relay(self, block: FactorBlock, messages: pa.Table, gram_to: range) -> pa.Table:
        """Solve a block's factors from incoming messages and build those for the opposite side."""
        return self._outbox(block, self._solve(block, messages, None), gram_to)

    def settle(
        self, block: FactorBlock, messages: pa.Table, gram: np.ndarray | None
    ) -> pa.Table:
        """Solve a block's factors from incoming messages and return ``idx`` and ``vector`` rows."""
        vectors = self._solve(block, messages, gram)
        return pa.table(
            {"idx": block.ids["idx"].copy(), "vector": as_vector_array(vectors)}
        )

    def _solve(
        self, block: FactorBlock, messages: pa.Table, gram: np.ndarray | None
    ) -> np.ndarray:
        if gram is None:
            gram = np.zeros((self.width, self.width))
            triu_idx = np.triu_indices(self.width)
            gram[triu_idx] = gram.T[triu_idx] = received(
                messages, GRAM, (float, triu_idx[0].shape)
            ).sum(axis=0)
        solver = LeastSquaresSolver(
            gram, self.alpha, self.regularization, self.nonnegative
        )
        packed_neighbors = received(
            messages, VECTORS, (np.uint8, (packed_vector_size(self.width),))
        )
        counts = block.ids["pairs"]
        offsets = np.cumsum(counts) - counts
        vectors = np.zeros((len(counts), self.width), np.float32)
        for rows in self._stacks(counts):
            pairs = block.pairs[offsets[rows, None] + np.arange(counts[rows[0]])]
            neighbor_vectors = unpack_vectors(packed_neighbors[pairs["place"]])
            vectors[rows] = solver.vectors(
                neighbor_vectors, pairs["rating"].astype(float)
            )

        partials = received(messages, SYSTEM, partial_system_dtype(self.width))
        for idx in np.unique(partials["idx"]):
            system = partials["system"][partials["idx"] == idx].sum(
                axis=0, keepdims=True
            )
            system[:, :-1] += np.tril(system[:, :-1], -1).mT
            vectors[np.searchsorted(block.ids["idx"], idx)] = solver.solve(system)[0]
        return vectors

    def _outbox(
        self, block: FactorBlock, vectors: np.ndarray, gram_to: range
    ) -> pa.Table:
        packed = pack_vectors(vectors)
        # Aggregate the quantized values that receivers see, so partitioning cannot change a system.
        quantized = unpack_vectors(packed)
        heavy_ids, group_starts = np.unique(block.shares["partner"], return_index=True)
        systems = np.zeros(len(heavy_ids), partial_system_dtype(self.width))
        systems["idx"] = heavy_ids
        for system, pairs in zip(
            systems["system"], np.split(block.shares[None], group_starts[1:], 1)
        ):
            batch = quantized[pairs["row"]], pairs["rating"].astype(float)
            system[:] = np.tril(
                partial_systems(*batch, self.alpha, self.regularization)[0]
            )
        gram_triu = (quantized.T @ quantized)[np.triu_indices(self.width)]
        outgoing = {
            VECTORS: (block.routes["band"], packed[block.routes["row"]]),
            GRAM: (np.array(gram_to), np.tile(gram_triu, (len(gram_to), 1))),
            SYSTEM: (block.shares["band"][group_starts], systems),
        }
        return pa.concat_tables(
            build_messages(block.number, kind, *outgoing[kind]) for kind in outgoing
        )

    def _stacks(self, counts: np.ndarray) -> list[np.ndarray]:
        """Group row indices by nonzero rating count, in batches small enough to solve together."""
        order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
        unique_counts, group_starts = np.unique(counts[order], return_index=True)
        batches = []
        for count, rows in zip(unique_counts, np.split(order, group_starts[1:])):
            batch_size = max(
                1, ELEMENTS_PER_BATCH // self.width // max(count, self.width)
            )
            batches += np.split(rows, range(batch_size, len(rows), batch_size))
        return batches


def build_messages(
    sender: int, kind: int, targets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Build one message per run of records with the same target, without copying the payload."""
    run_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    offsets = pa.array(
        np.append(run_starts, len(records)) * records[:1].nbytes, pa.int32()
    ).buffers()[1]
    payload = pa.py_buffer(records.reshape(-1).view(np.uint8))
    data = pa.Array.from_buffers(pa.binary(), len(run_starts), [None, offsets, payload])
    headers = (
        np.full(len(run_starts), value, np.int32)
        for value in (targets[run_starts], sender, kind)
    )
    return pa.table([*headers, data], MESSAGE_SCHEMA)


def received(messages: pa.Table, kind: int, dtype: tuple | np.dtype) -> np.ndarray:
    """Deserialize the records from all messages of one type, ordered by sender."""
    matching_rows = np.flatnonzero(as_numpy(messages["kind"]) == kind)
    order = matching_rows[
        np.argsort(as_numpy(messages["sender"])[matching_rows])
    ].tolist()
    return np.frombuffer(
        b"".join(messages["data"][row].as_buffer() for row in order), dtype
    )
