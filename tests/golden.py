"""A small invented statement whose parse was traced by hand, line by line.

Every name, amount and date below is made up for the tests.
"""

from decimal import Decimal as D
import datetime as dt

GOLDEN_LINES = [
    "CIBC Sample Card",
    "Statement date January 20, 2024",
    "Minimum payment due by Feb 10 $10.00",
    "Jan 01 Jan 02 OUTSIDE SHOP Retail 9.99",
    "Jan 01 Jan 02 E-PMT 4411 20.00",
    "Your payments",
    "Jan 02 Jan 03 PAYMENT - THANK YOU 500.00",
    "Jan 04 Jan 04 BRANCH TRANSFER $1,234.56",
    "Total payments $1,754.56",
    "Your new charges and credits",
    "Jan 05 Jan 06 STARBUCKS #12 TORONTO ON Restaurants 5.75",
    "Jan 06 Jan 07 WALMART PHARMACY 22 Retail 18.20",
    "Jan 07 Jan 08 CORNER STORE Retail and Grocery 12.00",
    "Jan 08 Jan 09 NETFLIX 16.99",
    "Jan 09 Jan 10 UBER EATS 25.00",
    "Jan 10 Jan 11 PARKING LOT 42 8.00",
    "Jan 11 Jan 12 COSTCO #55 -$45.00",
    "Dec 30 Jan 02 GIFT SHOP Retail 30.00",
    "Feb 30 March 1 BOOK SHOP Retail 7.00",
    "Jan 12 Jan 13 Payment Protector Insurance 4.10",
    "Jan 13 Jan 14 FX RATE Retail 12.345",
    "Jan 14 Jan 15 RETURN Retail 45.00 CR",
    "Jan 15  Jan 16 DOUBLE SPACE Retail 3.00",
    "Jan 16 Jan 17 3.00",
    "Jan 05 Jan 06 STARBUCKS #12 TORONTO ON Restaurants 5.75",
    "Prepared for: A. SAMPLE",
    "Jan 17 Jan 18 AFTER HEADER Retail 6.00",
]


def d(m, day, y=2024):
    return dt.date(y, m, day)


# (line index, kind, trans_date, post_date, description, category, amount)
GOLDEN_ENTRIES = [
    (4, "payment", d(1, 1), d(1, 2), "E-PMT 4411", None, D("20.00")),
    (6, "payment", d(1, 2), d(1, 3), "PAYMENT - THANK YOU", None, D("500.00")),
    (7, "payment", d(1, 4), d(1, 4), "BRANCH TRANSFER", None, D("1234.56")),
    (10, "charge", d(1, 5), d(1, 6), "STARBUCKS #12 TORONTO ON", "Restaurants", D("5.75")),
    (11, "charge", d(1, 6), d(1, 7), "WALMART PHARMACY 22", "Health", D("18.20")),
    (12, "charge", d(1, 7), d(1, 8), "CORNER STORE Retail and", "Grocery", D("12.00")),
    (13, "charge", d(1, 8), d(1, 9), "", "NETFLIX", D("16.99")),
    (14, "charge", d(1, 9), d(1, 10), "UBER", "EATS", D("25.00")),
    (15, "charge", d(1, 10), d(1, 11), "PARKING LOT 42", None, D("8.00")),
    (16, "charge", d(1, 11), d(1, 12), "COSTCO #55", "Grocery", D("-45.00")),
    (17, "charge", d(12, 30), d(1, 2), "GIFT SHOP", "Retail", D("30.00")),
    (18, "charge", None, d(3, 1), "BOOK SHOP", "Retail", D("7.00")),
    (19, "payment", d(1, 12), d(1, 13), "Payment Protector Insurance", None, D("4.10")),
    (20, "charge", d(1, 13), d(1, 14), "FX RATE Retail 12.", "Retail", D("345.00")),
    (24, "charge", d(1, 5), d(1, 6), "STARBUCKS #12 TORONTO ON", "Restaurants", D("5.75")),
]


def golden_tables(spark, account_id=1, doc_id=10, split_at=12):
    """The golden statement as an upload split over two pages."""
    uploads = spark.createDataFrame(
        [(doc_id, account_id, 1, "statements/golden.pdf", dt.datetime(2024, 1, 25, 12, 0), 2, None)],
        "doc_id BIGINT, account_id BIGINT, upload_batch BIGINT, file_name STRING, uploaded_at TIMESTAMP, "
        "page_count INT, byte_size BIGINT",
    )
    pages = spark.createDataFrame(
        [
            (doc_id, 2, "\n".join(GOLDEN_LINES[split_at:])),
            (doc_id, 1, "\n".join(GOLDEN_LINES[:split_at])),
        ],
        "doc_id BIGINT, page_no INT, page_text STRING",
    )
    return uploads, pages
