"""Small versions of all six input tables, with a high proportion of edge cases.

All descriptions are synthetic, and some are deliberately corrupted.
"""

import math
import random

from tests.support import make_decision, make_transaction, write_rows
from txlens.sources.tables import (
    DECISIONS,
    EVAL_LOGITS,
    RUN_LABELS,
    SCORING_LOGITS,
    TRANSACTIONS,
    VOCABULARY,
)

KEYWORDS = {
    "Groceries": ["SUPERMARKETS", "butcher", "Fruit & Veg"],
    "Cafe": ["CAFÉ #12", "café", "tea room"],
    "Fuel": ["fuel superx", "PETROL 24"],
    "Health/Pharmacy": ["chemist", "ΒΡΑΖΕΛ dental"],
    "Takeaway/Fastfood": ["burger bar", "星川食堂"],
    "Utilities": ["power bill"],
}
EDGE_CASE_LABELS = [
    None,
    "",
    "  ",
    "other",
    "Other ",
    " GROCERIES ",
    "Café",
    "O'Brien\\",
    "TaKeaway/Fastfood",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "***",
    "12 34",
    "\ttea\r\nroom ",
    "su­per​market\x1a �",
    "🍕 €5 $5",
    "x" * 101 + " fuel",
    "fuel cafe supermarkets " * 140,
]
DATES = [
    None,
    "1970-01-01",
    "2021-12-31 23:59:59.999999",
    "2022-01-01",
    "2022-01-31 23:59:59.999999",
    "2022-03-10 12:00",
    "2022-09-25 02:30",
    "2023-01-05 08:00",
]
LOAD_TIMESTAMPS = [
    None,
    "2021-12-30",
    "2022-02-07 23:59:59.999999",
    "2022-02-08",
    "2023-01-06",
    "2024-01-01",
]
AMOUNTS = [
    None,
    "0.00",
    "-4.50",
    "-4.50",
    "4.50",
    "-20.20",
    "-0.01",
    "1234.00",
    "-99999999999.99",
]
EDGE_CASE_LOGITS = [
    None,
    [],
    [0.5],
    [1.0, 1.0, 0.0],
    [-0.0, 0.0, -1.0],
    [2000.0, -2000.0, 1999.0],
    [0.0, 0.0, 0.0, 0.0, 9.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [math.inf, 0.0, 0.0],
    [1.0, -math.inf, 0.0],
]
LABELS_BY_RUN = {
    -1: ["Dining", "Fuel"],
    20: ["Cafe", "Fuel", "Groceries"],
    30: ["Groceries", "Cafe", "Groceries", "Fuel"],
}
TOKENS = "cafe fuel super ##market ##s # 12 tea room [UNK] [SEP] x ##x 星 & [CLS] bar [PAD] $ 5".split()
TOKEN_IDS = {
    token: 3_000_000_000 + 7 * position for position, token in enumerate(TOKENS)
}


def write(output_dir):
    rng = random.Random(7)

    def generate_description(category):
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_TEXTS)
        merchant = rng.choice(["", "", f"shop{rng.randrange(25)} "])
        return (
            rng.choice(["", "POS ", "tap *"])
            + merchant
            + rng.choice([*KEYWORDS[category], ""])
        )

    def generate_logits():
        return (
            rng.choice(EDGE_CASE_LOGITS)
            if rng.random() < 0.4
            else [rng.randrange(-8, 9) / 2 for _ in range(3)]
        )

    def shuffle_with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    transactions = []
    for i in range(400):
        category = rng.choice(list(KEYWORDS))
        label = rng.choices(
            [category, "Other", rng.choice(EDGE_CASE_LABELS)], [55, 37, 8]
        )[0]
        tx_kwargs = {
            "date": rng.choice(DATES),
            "loaded": rng.choice(LOAD_TIMESTAMPS),
            "account": rng.choice([None, 1, 1, -2]),
        }
        tx_id = f"{rng.choice('tTé𝐭ｔ')}{i}"
        transactions.append(
            make_transaction(
                tx_id,
                label,
                generate_description(category),
                rng.choice(AMOUNTS),
                **tx_kwargs,
            )
        )

    tx_ids = [row[0] for row in transactions] + ["missing-1", "missing-2"]
    hot_tx_id = next(row[0] for row in transactions if row[4] == "Other")
    decision_labels = (
        ["Cafe"] * 12 + ["Fuel"] * 3 + [None, "Other", "Dining", "", "other"]
    )
    decisions = [
        make_decision(
            hot_tx_id if rng.random() < 0.33 else rng.choice(tx_ids),
            rng.choice(decision_labels),
            seq,
            rng.choice(LOAD_TIMESTAMPS),
        )
        for seq in range(-50, 1000, 3)
    ]
    eval_logits = [
        (
            tx_id,
            run_id,
            epoch,
            rng.choice([0, 0, 1, 1, 2, 3, None, -100]),
            generate_logits(),
        )
        for run_id, n_epochs in {-1: 1, 20: 3, 30: 2, 40: 1}.items()
        for epoch in range(1, n_epochs + 1)
        for tx_id in rng.sample(tx_ids, 160)
    ]
    eval_logits.append((tx_ids[0], 30, 3, None, None))
    scoring_logits = [
        (tx_id, run_id, generate_logits())
        for run_id in LABELS_BY_RUN
        for tx_id in rng.sample(tx_ids, 300)
    ]
    run_labels = [
        (run_id, *entry)
        for run_id, labels in LABELS_BY_RUN.items()
        for entry in enumerate(labels)
    ]

    table_rows = [
        (TRANSACTIONS, transactions),
        (DECISIONS, shuffle_with_duplicates(decisions)),
        (EVAL_LOGITS, shuffle_with_duplicates(eval_logits)),
        (SCORING_LOGITS, shuffle_with_duplicates(scoring_logits)),
        (RUN_LABELS, run_labels),
        (VOCABULARY, [(token_id, token) for token, token_id in TOKEN_IDS.items()]),
    ]
    for table, rows in table_rows:
        write_rows(table, table.path_in(output_dir), rows)
    return str(output_dir)
