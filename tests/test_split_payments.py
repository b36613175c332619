from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, when

from tallyworks.functions.amounts import AMOUNT
from tallyworks.lines import dated_items
from tallyworks.settlement.matching import match_open_items
from tallyworks.settlement.splits import match_split_payments
from tallyworks.sources.books import read_books
from tests.support import make_model, line, rows


def collect_proposed_groups(matches_df) -> set[frozenset[int]]:
    groups = defaultdict(set)
    for line_id, part_line_id in rows(matches_df, "line_id", "part_line_id"):
        groups[line_id] |= {line_id, part_line_id}
    return set(map(frozenset, groups.values()))


def test_matches_collective_payments_and_instalments(spark):
    amounts_by_party = {
        "collective": [10, 999, 20, -30],
        "instalments": [100, -60, 7, -40],
        "long": [*range(1, 21), -210],
        "paired off": [10, 20, -20, -30],
        "competing": [10, 20, 40, -60, -30],
        "short": [10, 20, "-29.99"],
        "seven": [11, 12, 13, -5, 14, 15, 16, 17, -98],
        "twelve": [1200, *[-100, 1] * 12],
        "uncovered": [50, 1, 2, -3, 60, -110],
    }
    history = [
        line(day, None, net, party_id=party)
        for party, net_amounts in amounts_by_party.items()
        for day, net in enumerate(net_amounts)
    ]
    history += [
        line(day, None, net, party_id="late")
        for day, net in [(0, 1), (1, 2), (200, -3)]
    ]
    history += [
        line(0, None, net, party_id="tallied", tally_number=1) for net in (1, 2, -3)
    ]
    documents = [
        {"id": day, "dt": date(2024, 1, 1) + timedelta(day)} for day in range(201)
    ]

    matches_df = match_split_payments(
        make_model(spark, document=documents, history=history)
    )
    assert rows(matches_df, "party_id", "kind", "amount", "part_amount") == [
        *(("collective", "collective", 30, part) for part in (10, 20)),
        *(("competing", "collective", 60, part) for part in (20, 40)),
        *(("instalments", "instalments", 100, part) for part in (40, 60)),
        *(("late", "collective", 3, part) for part in (1, 2)),
        *(("long", "collective", 210, part) for part in range(1, 21)),
        *(("seven", "collective", 98, part) for part in range(11, 18)),
        *[("twelve", "instalments", 1200, 100)] * 12,
        *(("uncovered", "collective", 3, part) for part in (1, 2)),
        *(("uncovered", "collective", 110, part) for part in (50, 60)),
    ]


def test_proposed_groups_are_disjoint_open_and_net_to_zero(spark, odd_tables):
    # Tripling the credits leaves few one-to-one matches and many overlapping candidate groups.
    model = read_books(spark, odd_tables)
    tripled_credit = expr("credit * 3").cast(AMOUNT)
    model = model.replace(history=model.history.withColumn("credit", tripled_credit))
    items_by_id = {item.id: item for item in dated_items(model).collect()}
    groups = collect_proposed_groups(match_split_payments(model))
    assert groups

    pairs = rows(match_open_items(model), "debit_line_id", "credit_line_id")
    assert (
        max(
            Counter(
                line_id for group in [*groups, *pairs] for line_id in group
            ).values()
        )
        == 1
    )
    for group in groups:
        members = [items_by_id[line_id] for line_id in group]
        assert sum(item.net for item in members) == 0
        assert len(members) > 2 and len({item.party_id for item in members}) == 1
        assert not any(
            item.tallied or item.tally_number is not None for item in members
        )


@pytest.mark.parametrize(
    ("every", "recall", "precision"), [(10, 0.7, 0.95), (1, 0.856, 0.89)]
)
def test_meets_recall_and_precision_thresholds_on_masked_tallies(
    spark, sample_tables, every, recall, precision
):
    model = read_books(spark, str(sample_tables / "sf0.01"))
    mask = col("tally_number") % every == 0
    items_by_tally = defaultdict(list)
    for item in dated_items(model).filter(mask).collect():
        items_by_tally[item.party_id, item.tally_number].append(item)
    expected = {
        frozenset(item.id for item in items)
        for items in items_by_tally.values()
        if len(items) > 2
        and sum(item.net for item in items) == 0
        and 1 in Counter(item.net > 0 for item in items).values()
    }

    masked_df = model.history.withColumns(
        {
            name: when(mask, None).otherwise(col(name))
            for name in ("tallied", "tally_number")
        }
    )
    actual = collect_proposed_groups(
        match_split_payments(model.replace(history=masked_df))
    )
    masked_ids = {item.id for items in items_by_tally.values() for item in items}
    assert len(actual & expected) >= recall * len(expected)
    assert len(actual & expected) >= precision * sum(
        bool(group & masked_ids) for group in actual
    )
