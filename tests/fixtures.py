"""Small hand-made raw tables with dirty rows, and their expected cleaned results.

All rows are invented for the tests. c1 and c2 are one person, c5 has no orders and the only
order of c6 has no purchase time. o1 is an hour early and o2 two hours late across midnight;
o3 is cancelled and sits exactly on the activity cutoff, which spans a leap day; o4 misses the
cutoff by a second and has no items; o5 has an unknown customer and an impossible date. Item
o2/1 repeats, o9 and p9 are orphans. p2 has a zero dimension, p3 two negative ones and p4 a
missing-value token and an exponent.
"""

CUSTOMERS_CSV = '''customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01310,alder,AA
c2,u1,01311,"birch, ""upper""",AA
c3,u2,20000,cedar,BB
c4,u3,30000,dune,BB
c5,u4,40000,elm,CC
c6,u5,50000,NA,CC
'''

ORDERS_CSV = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2020-06-01 12:00:00,2020-06-01 13:00:00,2020-06-02 09:00:00,2020-06-09 23:00:00,2020-06-10 00:00:00
o2,c2,delivered,2019-01-05 08:00:00,2019-01-05 09:00:00,,2019-01-21 01:00:00,2019-01-20 23:00:00
o3,c3,canceled,2019-06-02 12:00:00,,,,2019-06-20 00:00:00
o4,c4,delivered,2019-06-02 11:59:59,junk,2019-06-03 10:00:00,2019-06-17 12:00:00,2019-06-15 00:00:00
o5,c9,shipped,2020-01-01 00:00:00,2020-01-01 01:00:00,2020-01-02 00:00:00,2020-02-30 00:00:00,2020-01-15 00:00:00
o6,c6,created,,,,,
"""

ITEMS_CSV = """order_item_id,order_id,product_id,seller_id,shipping_limit_date,price,freight_value
1,o1,p1,s1,2020-06-03 00:00:00,10.00,1.50
2,o1,p2,s1,2020-06-03 00:00:00,20.00,2.50
1,o2,p1,s2,2019-01-07 00:00:00,5.25,0.00
1,o2,p1,s2,2019-01-07 00:00:00,5.25,0.00
1,o3,p9,s2,junk,40.00,4.00
1,o5,p3,s3,,7.00,1.00
1,o9,p9,s3,2020-01-03 00:00:00,100.00,9.00
"""

PRODUCTS_CSV = """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,toys,10,100,2,500,10,20,30
p2,,,,,250,5,0,5
p3,tools,8,abc,-1,40.0,-2,-3,4
p4,N/A,5,50,0,1e3,1.5,2,3
"""

# order_id -> (delayed_days, completed, shipped, approved, order_total, total_freight, num_items, unique id)
EXPECTED_ORDERS = {
    "o1": (-1, True, True, True, 30.0, 4.0, 2, "u1"),
    "o2": (0, True, False, True, 10.5, 0.0, 1, "u1"),
    "o3": (None, False, False, False, 40.0, 4.0, 1, "u2"),
    "o4": (2, True, True, False, 0.0, 0.0, 0, "u3"),
    "o5": (None, False, True, True, 7.0, 1.0, 1, None),
    "o6": (None, False, False, False, 0.0, 0.0, 0, "u5"),
}

# customer_id -> (first, last, num_orders, total_revenue, active)
EXPECTED_CUSTOMERS = {
    "c1": ("2019-01-05 08:00:00", "2020-06-01 12:00:00", 2, 40.5, True),
    "c2": ("2019-01-05 08:00:00", "2020-06-01 12:00:00", 2, 40.5, True),
    "c3": ("2019-06-02 12:00:00", "2019-06-02 12:00:00", 1, 40.0, True),
    "c4": ("2019-06-02 11:59:59", "2019-06-02 11:59:59", 1, 0.0, False),
    "c5": (None, None, 0, 0.0, False),
    "c6": (None, None, 1, 0.0, False),
}

EXPECTED_PRODUCTS = {
    "p1": ("toys", 10.0, 100.0, 2.0, 500.0, 10.0, 20.0, 30.0, 6000.0),
    "p2": ("unknown", 0.0, 0.0, 0.0, 250.0, 5.0, 0.0, 5.0, 0.0),
    "p3": ("tools", 8.0, 0.0, 0.0, 40.0, 0.0, 0.0, 4.0, 0.0),
    "p4": ("unknown", 5.0, 50.0, 0.0, 1000.0, 1.5, 2.0, 3.0, 9.0),
}


def write_raw(tmp_path, overrides=None):
    """Write the four raw CSV files (optionally replaced) and return their paths by entity."""
    texts = {"customers": CUSTOMERS_CSV, "orders": ORDERS_CSV, "order_items": ITEMS_CSV, "products": PRODUCTS_CSV}
    texts.update(overrides or {})
    paths = {}
    for name, text in texts.items():
        p = tmp_path / f"{name}.csv"
        p.write_text(text)
        paths[name] = str(p)
    return paths


def read_raw(spark, tmp_path, overrides=None):
    from retail_refinery.schemas import RAW_COLUMNS
    from retail_refinery.sources.csv import read_csv
    from retail_refinery.sources.raw import RawTables

    paths = write_raw(tmp_path, overrides)
    return RawTables(**{e: read_csv(spark, paths[e], columns=RAW_COLUMNS[e]) for e in paths})
