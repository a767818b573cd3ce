"""The edge-case help desk dataset, extended with typical customers that carry a learnable signal.

Dissatisfied customers use negative keywords, give low ratings and become inactive. All data is
synthetic and generated for the tests.
"""

import random
from datetime import timedelta

from tests.support import make_timestamp, read_table, write_table
from ticketlens.schemas import RAW_SCHEMAS

# Keywords and survey rating code for each sentiment.
SENTIMENT_PROFILES = {
    "positive": (["excelente", "adorei", "perfeito", "rápido"], 103),
    "neutral": (["prazo", "fatura", "cadastro", "dúvida"], 100),
    "negative": (["defeito", "atraso", "cancelar", "péssimo"], -103),
}
FILLER_PHRASES = ["o pedido", "da loja", "hoje", "aparelho", "suporte", "entrega"]


def write_synthetic_signal_tables(
    output_dir, edge_case_dir, num_customers: int = 500
) -> None:
    """Write all twelve raw tables."""
    rng = random.Random(21)
    tables = {table: read_table(edge_case_dir, table) for table in RAW_SCHEMAS}
    for customer_id in range(1000, 1000 + num_customers):
        is_dissatisfied = rng.random() < 0.4
        is_inactive = rng.random() < (0.92 if is_dissatisfied else 0.08)
        contact = {
            "id": customer_id,
            "email": f"c{customer_id}@example.com",
            "fetched_at": make_timestamp(),
        }
        tables["contacts"].append(contact)
        for ticket_id in range(10 * customer_id, 10 * customer_id + rng.randint(1, 5)):
            (sentiment,) = rng.choices(
                list(SENTIMENT_PROFILES), [1, 1, 12] if is_dissatisfied else [8, 5, 1]
            )
            keywords, rating_code = SENTIMENT_PROFILES[sentiment]
            words = [
                *rng.choices(keywords, k=2),
                *rng.choices(FILLER_PHRASES, k=rng.randint(1, 12)),
            ]
            updated_at = make_timestamp() - timedelta(
                days=rng.randint(1, 80) + 100 * is_inactive
            )
            tables["tickets"].append(
                {
                    "id": ticket_id,
                    "description": " ".join(rng.sample(words, len(words))),
                    "status": rng.choice([2, 4, 5]),
                    "priority": rng.choice([1, 2, 3, 4, None]),
                    "created_at": (
                        updated_at - timedelta(hours=rng.randint(1, 50))
                    ).isoformat(),
                    "updated_at": updated_at.isoformat(),
                    "requester_id": customer_id,
                    "fetched_at": make_timestamp(),
                }
            )
            rating_row = {
                "id": ticket_id,
                "ticket_id": ticket_id,
                "ratings": [("default_question", rating_code)],
            }
            label_row = {
                "ticket_id": ticket_id,
                "sentiment_label": sentiment,
                "sentiment_score": rng.random(),
            }
            tables["satisfaction_ratings"].append(rating_row)
            tables["sentiment_labels"].append(label_row)
    for table, rows in tables.items():
        write_table(output_dir, table, rows)
