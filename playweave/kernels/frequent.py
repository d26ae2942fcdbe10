"""A fixed-size heavy-hitters sketch of the most played items in one partition."""

from collections.abc import Iterable, Iterator

import pandas as pd


def summarize_plays(
    batches: Iterable[pd.DataFrame], max_counters: int
) -> Iterator[pd.DataFrame]:
    """Yield weighted Misra-Gries counters, then a null-item row with the total plays subtracted.

    When the sketch exceeds its capacity, all counters are decremented by the largest evicted count.
    Each item is therefore undercounted by at most the partition's total plays / ``max_counters``.
    """
    counts, total_plays = None, 0
    for batch in batches:
        plays = batch.set_index("item_id")["plays"]
        total_plays += int(plays.sum())
        counts = pd.concat([counts, plays]).groupby(level=0).sum()
        if len(counts) > max_counters:
            top_counts = counts.nlargest(max_counters + 1)
            counts = top_counts.iloc[:max_counters] - top_counts.iloc[max_counters]
    if counts is not None:
        yield counts.reset_index()
        yield pd.DataFrame(
            {"item_id": [None], "plays": [total_plays - int(counts.sum())]}
        )
