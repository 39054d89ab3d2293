"""Shared pieces of the DuckDB SQL that states what the jobs return.

The SQL is DuckDB over the raw landing tables registered as views under
their own names (``account_transactions`` for transactions). The tests run
each job and its SQL over small tables and compare the rows.
"""

from __future__ import annotations

# Each exact row once.
DISTINCT_TABLES = """
tx AS (SELECT DISTINCT * FROM account_transactions),
cust AS (SELECT DISTINCT * FROM customers),
acct AS (SELECT DISTINCT * FROM accounts),
dev AS (SELECT DISTINCT * FROM devices),
links AS (SELECT DISTINCT * FROM customer_devices),
alerts AS (SELECT DISTINCT * FROM fraud_alerts)"""

# Transactions above 4000 with no alert, and the alert each one gets from a
# run at 2026-01-05 02:00:00 (ids are the UUID-shaped md5 of the transaction id).
PENDING_AND_NEW_ALERTS = """
pending AS (
  SELECT * FROM tx
  WHERE amount > 4000
    AND transaction_id NOT IN (SELECT transaction_id FROM alerts WHERE transaction_id IS NOT NULL)),
new_alerts AS (
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
           || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS alert_id,
         transaction_id,
         CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END
           AS severity,
         'Transaction of $' || CAST(amount AS VARCHAR) || ' flagged for review' AS description,
         TIMESTAMP '2026-01-05 02:00:00' AS created_at
  FROM (SELECT *, upper(md5('alert:id:' || transaction_id)) AS h FROM pending))"""

# The transactions after the run: pending ones flagged with the detection reason.
MARKED = """
marked AS (
  SELECT transaction_id, account_id, customer_id, device_id, amount, merchant, location, "timestamp",
         CASE WHEN transaction_id IN (SELECT transaction_id FROM pending) THEN TRUE ELSE is_flagged END
           AS is_flagged,
         CASE WHEN transaction_id IN (SELECT transaction_id FROM pending)
              THEN 'Flagged due to high transaction amount' ELSE reason END AS reason
  FROM tx)"""

# Graph: nodes, USES edges and paths over the given transaction and alert CTEs.
GRAPH = """
tnodes AS (SELECT * FROM {tx} WHERE device_id IN (SELECT device_id FROM dev)),
anodes AS (SELECT * FROM {alerts} WHERE transaction_id IN (SELECT transaction_id FROM tnodes)),
uses AS (
  SELECT DISTINCT customer_id, device_id FROM links
  WHERE customer_id IN (SELECT customer_id FROM cust) AND device_id IN (SELECT device_id FROM dev)),
paths AS (
  SELECT c.customer_id, c.name AS customer_name, c.email AS customer_email,
         d.device_id, d.device_type, d.ip_address,
         t.transaction_id, t.amount, t.merchant, t.location, t."timestamp",
         a.alert_id, a.severity, a.description, a.created_at
  FROM uses u
  JOIN (SELECT DISTINCT customer_id, name, email FROM cust) c ON u.customer_id = c.customer_id
  JOIN dev d ON u.device_id = d.device_id
  JOIN tnodes t ON t.device_id = d.device_id
  JOIN anodes a ON a.transaction_id = t.transaction_id)"""


def uniform(key_sql: str) -> str:
    """DuckDB form of the seeded uniform value of a key string."""
    return f"((('0x' || substr(md5({key_sql}), 1, 13))::BIGINT) / 4503599627370496.0)"


def uuid_of(key_sql: str) -> str:
    """DuckDB form of the UUID-shaped id of a key string."""
    h = f"upper(md5({key_sql}))"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


def week_sql(ts: str, first_day: str = "sunday") -> str:
    """DuckDB form of the week number (DuckDB's dayofweek is 0 for Sunday)."""
    shift = 0 if first_day == "sunday" else 6
    d = f"((dayofweek(date_trunc('year', {ts})) + {shift}) % 7)"
    return f"CAST(floor((dayofyear({ts}) + {d} - 1) / 7) + 1 AS INTEGER)"
