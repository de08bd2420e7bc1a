"""A ten-record delivery file, made up for the tests, covering the load's edge cases.

Row 1 has a comma and a doubled quote in a field and rounds 20.005 up;
row 2 uses a padded date; row 3 rounds -20.005 away from zero; row 4
gives product P1 a second name and a location a second region; row 5 has
zero sales on a leap day; row 6 ships after the calendar ends; row 7 has no
state; row 8 has no customer id; row 9 lacks its three last fields; row 10
never closes a quote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.schemas import STAGING_COLUMNS
from starmart.sources import feed

HEADER = (
    "Category,City,Country,Customer.ID,Customer.Name,Discount,Market,Number_of_records,Order.Date,Order.ID,"
    "Order.Priority,Product.ID,Product.Name,Profit,Quantity,Region,Row.ID,Sales,Segment,Ship.Date,Ship.Mode,"
    "Shipping.Cost,State,Sub.Category,Year,Market2,weeknum"
)

RECORDS = [
    'Tech,Alton,Aland,C1,Ana Roe,0,M1,1,1/5/2011,O1,High,P1,"Cable, 6"" black",20.005,2,North,1,100,Consumer,1/9/2011,Road,5.5,East,Cables,2011,MX,2',
    "Tech,Alton,Aland,C1,Ana Roe,0.1,M1,1,01/05/2011,O1,High,P2,Stand 5 ¾”,9.99,1,North,2,100,Consumer,1/9/2011,Road,4.5,East,Stands,2011,MX,2",
    "Furniture,Brook,Aland,C2,Ana Roe,0.2,M1,1,3/31/2011,O2,Low,P3,Desk,-20.005,3,South,3,300,Consumer,4/2/2011,Road,30,East,Desks,2011,MX,14",
    "Tech,Alton,Aland,C3,Bo Lin,0,M1,1,1/15/2012,O3,Low,P1,Zip cable,60,4,West,4,400,Corporate,1/15/2012,Air,10,East,Cables,2012,MX,3",
    "Supplies,Alton,Borland,C3,Bo Lin,0,M2,1,2/29/2012,O4,Low,P4,Desk,0,1,North,5,0,Corporate,3/2/2012,Road,0,East,Pads,2012,MX,9",
    "Tech,Alton,Aland,C4,Cy Poe,0,M1,1,12/30/2014,O5,Low,P2,Stand 5 ¾”,7,1,North,6,70,Consumer,1/3/2015,Road,1,East,Stands,2014,MX,53",
    "Tech,Cove,Aland,C1,Ana Roe,0,M1,1,6/1/2012,O6,Low,P2,Stand 5 ¾”,8,1,North,7,80,Consumer,6/3/2012,Road,1,,Stands,2012,MX,22",
    "Tech,Alton,Aland,,Nobody,0,M1,1,6/1/2012,O7,Low,P5,Hub,9,1,North,8,90,Consumer,6/3/2012,Road,1,East,Hubs,2012,MX,22",
    "Furniture,Brook,Aland,C2,Ana Roe,0,M1,1,3/10/2012,O8,Low,P3,Desk,70.01,2,South,9,200,Consumer,3/12/2012,Road,20,East,Desks",
    'Tech,Alton,Aland,C5,Di Fay,0,M1,1,6/1/2012,O9,Low,P6,"Open quote,1,1,North,10,10,Consumer,6/3/2012,Road,1,East,Hubs,2012,MX,22',
]

EXTRACTED_AT = dt.datetime(2015, 1, 10, 3, 0, 0)


def lines_frame(spark: SparkSession, records: list[str] | None = None) -> DataFrame:
    """The file as extract_lines rows (header first)."""
    rows = [(1000 + i, "feed_01_20150110.csv", i + 1, text, EXTRACTED_AT)
            for i, text in enumerate([HEADER, *(records or RECORDS)])]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, received_at timestamp_ntz")


def extract_frame(spark: SparkSession, records: list[str] | None = None, files: list[str] | None = None) -> DataFrame:
    """The readable records as order_extract rows.

    ``files`` names the extract file of each record in order (one file by
    default); each file's extracted_at is a day later than the previous one.
    """
    staged = feed.staging_rows(feed.parse_lines(lines_frame(spark, records)))
    names = files or ["extract_2015_01.csv"] * 10
    mapping = spark.createDataFrame(
        [(i + 2, n, EXTRACTED_AT + dt.timedelta(days=sorted(set(names)).index(n))) for i, n in enumerate(names)],
        "line_no int, extract_file string, extracted_at timestamp_ntz",
    )
    return staged.join(mapping, "line_no").select(*STAGING_COLUMNS, "extract_file", "extracted_at")
