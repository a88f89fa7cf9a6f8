"""A small hand-written set of raw sources with one of each awkward case,
written as real CSV files and a JSON Lines review collection.

Short ids ('a1', 'c1', 'b1') are left-padded with zeros to 32 hex digits.
"""

import json
import os

from starmart.schemas import SOURCES

ORDERS = [
    ("a1", "c1", "delivered", "2017-10-02 10:56:33"),
    ("a1", "c2", "canceled", "2018-01-01 00:00:00"),
    ("a2", "c2", "shipped", "2018-03-31 23:59:59"),
    ("a3", "c1", "unavailable", "2018-04-01 00:00:00"),
    ("a4", "c3", "delivered", "2017-10-02 10:56:33"),
]
ITEMS = [
    ("a1", 2, "b2", "20.00", "2.00"),
    ("a1", 1, "b1", "10.00", "1.00"),
    ("a2", 1, "b1", "58.90", "13.29"),
    ("a4", 1, "b3", "5.00", "0.50"),
    ("a4", 3, "b3", "5.00", "0.50"),
    ("a9", 1, "b1", "1.00", "1.00"),
]
PAYMENTS = [
    ("a1", 2, "voucher", "1"),
    ("a1", 1, "credit_card", "8"),
    ("a1", 3, "voucher", "1"),
    ("a2", 1, "boleto", "1"),
    ("a2", 1, "boleto", "6"),
    ("a4", 1, "credit_card", ""),
    ("a4", 2, "credit_card", "3"),
]
CUSTOMERS = [
    ("c1", "u1", "sao paulo", "SP"),
    ("c1", "u1", "santos", "SP"),
    ("c2", "u2", "", "RJ"),
    ("c3", "u3", "NA", "MG"),
    ("c4", "u4", "recife", "PE"),
]
PRODUCTS = [
    ("b1", "perfumaria"),
    ("b1", "esporte_lazer"),
    ("b2", ""),
    ("b3", "nan"),
    ("b4", "bebes"),
]
REVIEWS = [
    {"order_id": "a1", "review_score": 5},
    {"order_id": "a2", "review_score": "nan"},
    {"order_id": "a4", "review_score": "4"},
    {"order_id": "a9", "review_score": 1},
]


def pad(short: str) -> str:
    """Zero-pad a short id to 32 characters (hex-looking ids stay valid)."""
    return short if len(short) >= 32 or not short else short.rjust(32, "0")


def canonical(short: str) -> str:
    h = pad(short)
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def _csv_field(v) -> str:
    s = "" if v is None else str(v)
    if any(ch in s for ch in ',"\n'):
        s = '"' + s.replace('"', '""') + '"'
    return s


def _write_csv(path: str, name: str, rows: list[dict]) -> None:
    cols = [f.name for f in SOURCES[name].fields]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(cols) + "\n")
        for r in rows:
            fh.write(",".join(_csv_field(r.get(c)) for c in cols) + "\n")


def build(folder: str, orders=None, items=None, payments=None, customers=None,
          products=None, reviews=None) -> str:
    """Write the fixture (or a variation of it) into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    orders = ORDERS if orders is None else orders
    items = ITEMS if items is None else items
    payments = PAYMENTS if payments is None else payments
    customers = CUSTOMERS if customers is None else customers
    products = PRODUCTS if products is None else products
    reviews = REVIEWS if reviews is None else reviews
    _write_csv(f"{folder}/order_headers.csv", "order_headers", [
        {"order_id": pad(o), "customer_id": pad(c), "order_status": s, "order_purchase_timestamp": t}
        for o, c, s, t in orders])
    _write_csv(f"{folder}/order_lines.csv", "order_lines", [
        {"order_id": pad(o), "order_item_id": n, "product_id": pad(p), "seller_id": pad("5e"),
         "price": pr, "freight_value": fr} for o, n, p, pr, fr in items])
    _write_csv(f"{folder}/order_payments.csv", "order_payments", [
        {"order_id": pad(o), "payment_sequential": n, "payment_type": t, "payment_installments": i,
         "payment_value": "1.00"} for o, n, t, i in payments])
    _write_csv(f"{folder}/shop_customers.csv", "shop_customers", [
        {"customer_id": pad(c), "customer_unique_id": pad(u), "customer_zip_code_prefix": "01000",
         "customer_city": city, "customer_state": st} for c, u, city, st in customers])
    _write_csv(f"{folder}/catalog_products.csv", "catalog_products", [
        {"product_id": pad(p), "product_category_name": cat} for p, cat in products])
    with open(f"{folder}/order_reviews.json", "w", encoding="utf-8") as fh:
        for i, r in enumerate(reviews):
            doc = dict(r)
            doc["order_id"] = pad(doc["order_id"])
            doc["_id"] = f"{0x5a000000 + i:08x}0000000000000000"
            fh.write(json.dumps(doc) + "\n")
    return folder


FORMATS = {"order_headers": "csv", "order_lines": "csv", "order_payments": "csv",
           "shop_customers": "csv", "catalog_products": "csv", "order_reviews": "json"}
