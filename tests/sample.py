"""A small hand-built reconciliation sample and helpers to build inputs.

All names, amounts and notes are made up for the tests. Ids use four digits,
so the sample runs with ``ReconConfig(id_digits=4, po_digits=4)``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from remitmatch.config import ReconConfig
from remitmatch.sources.tables import Tables

SAMPLE_CONFIG = ReconConfig(id_digits=4, po_digits=4)

INVOICE_DDL = ("invoice_id string, vendor string, po_number string, invoice_date date, due_date date, "
               "currency string, amount decimal(18,2), seq bigint")
PAYMENT_DDL = ("payment_id string, payment_date date, payer_name string, currency string, amount decimal(18,2), "
               "reference string, received_at timestamp, seq bigint")
NOTE_DDL = "source string, text string, seq bigint"
REPLY_DDL = "batch_id bigint, item_no int, key string, explanation string, batch_status string"

D0, DUE, PAID = dt.date(2025, 1, 1), dt.date(2025, 1, 31), dt.date(2025, 1, 15)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def invoice(inv_id, vendor, amount, currency="USD", po=None, due=DUE, seq=0, date=D0):
    return (inv_id, vendor, po, date, due, currency, money(amount), seq)


def payment(pid, payer, amount, reference, currency="USD", date=PAID, seq=0, received=None):
    received = received or dt.datetime.combine(date or PAID, dt.time(12))
    return (pid, date, payer, currency, money(amount), reference, received, seq)


SAMPLE_INVOICES = [
    invoice("INV-1001", "ACME Logistics", 1200, po="PO-8891", seq=1),
    invoice("INV-1002", "Grupo Norte SA", 850, po="PO-8892", seq=2),
    invoice("INV-1003", "Harbor Tools", 4300, po="PO-8893", seq=3),
    invoice("INV-1004", "Delta Office", 600, po="PO-8894", seq=4),
    invoice("INV-1005", "Summit Print", 1500, po="PO-8895", seq=5),
    invoice("INV-1006", "Northwind Foods", 9800, currency="MXN", po="PO-8896", seq=6),
    invoice("INV-1007", "Orion Cloud", 700, po="PO-8897", seq=7),
    invoice("INV-1008", "Nova Packaging", 2100, po="PO-8898", seq=8),
]
SAMPLE_PAYMENTS = [
    payment("PAY-9001", "ACME Logistcs", 1200, "Wire INV-1001", seq=1),
    payment("PAY-9002", "Grupo Norte", 850, "INV1002", seq=2),
    payment("PAY-9003", "Harbor Tools", 3000, "invoice 1003", seq=3),
    payment("PAY-9004", "Unknown Vendor", 600, "PO-8894", seq=4),
    payment("PAY-9005", "Summit Print", 1490, "INV-1005", seq=5),
    payment("PAY-9006", "Northwind Food", 9800, "INV-1006", currency="MXN", seq=6),
    payment("PAY-9007", "Orion Cloud", 700, "INV-1007", seq=7),
    payment("PAY-9008", "Orion Cloud", 700, "INV-1007", seq=8),
    payment("PAY-9009", "Nova Packaging", 2100, "INV-1008", currency="EUR", seq=9),
    payment("PAY-9010", "Random Supplier", 300, "No invoice reference", seq=10),
]
SAMPLE_NOTES = [
    ("email", "Transfer for INV-1001 confirmed by the vendor.", 1),
    ("email", "INV-1003 gets a partial transfer this month.", 2),
    ("email", "A 10 USD discount was agreed for INV-1005.", 3),
    ("email", "INV-1007 seems to have been sent twice.", 4),
    ("email", "Anything from Nova in EUR must be manually reviewed.", 5),
]


def tables(spark, invoices, payments, notes=(), replies=None) -> Tables:
    return Tables(
        spark.createDataFrame(list(invoices), INVOICE_DDL),
        spark.createDataFrame(list(payments), PAYMENT_DDL),
        spark.createDataFrame(list(notes), NOTE_DDL),
        None if replies is None else spark.createDataFrame(list(replies), REPLY_DDL),
    )


def sample_tables(spark, replies=None) -> Tables:
    return tables(spark, SAMPLE_INVOICES, SAMPLE_PAYMENTS, SAMPLE_NOTES, replies)
