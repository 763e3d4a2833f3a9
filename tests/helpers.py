"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from replenish import schemas


def raw_rows(spark, rows: list[dict]):
    """A raw export frame: every column of the export, unspecified ones NULL."""
    names = [f.name for f in schemas.ORDER_LINES.fields]
    base = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full.update(order_item_id=i + 1, order_id=i + 1, category_id=1, department_name="d",
                    product_id=1, product_name="p", product_price=1.0, quantity=1,
                    days_shipping_scheduled=1, delivery_status="s", order_status="COMPLETE",
                    shipping_mode="m", customer_id=1, ingest_ts=base)
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return spark.createDataFrame(out, schemas.ORDER_LINES)


def daily_rows(spark, rows: list[tuple]):
    """Daily demand from (category, date, quantity[, avg_discount_rate, late_delivery_risk])."""
    full = []
    for r in rows:
        cat, d, q = r[:3]
        disc = r[3] if len(r) > 3 else 0.1
        late = r[4] if len(r) > 4 else 0.5
        full.append((cat, d, int(q), float(q) * 10.0, disc, late))
    return spark.createDataFrame(full, schemas.DAILY_DEMAND)


def days(start: dt.date, n: int) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]
