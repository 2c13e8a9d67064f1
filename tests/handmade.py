"""Three small catalogue records with known ids, and helpers to build records.

All values are made up for the tests.
"""

from __future__ import annotations

import copy

from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.models.indexed import FILE_COL, ROW_COL
from vitrine.schemas import RECORD_SCHEMA


def entry(label, content):
    return {"label": label, "content": content}


def resource(url, width=100, height=50, dims=True):
    return {"label": "Screen", "width": width, "height": height, "url": url,
            "dimensions": f"{width}x{height}" if dims else None}


def medium(k, resources, guid="g"):
    return {"type": "Images", "guid": f"{guid}{k}" if guid else None, "idsId": f"ids-{k}",
            "thumbnail": f"t/{k}", "content": f"c/{k}", "resources": resources}


def record(i, notes=1, phys=1, names=1, credit=1, setname=1, media=None, geo=None,
           object_type=None, freetext=True):
    ft = {
        "identifier": [entry("Inventory Number", f"A{i}")],
        "creditLine": [entry("Credit Line", f"Gift of O'Neil {i}")][:credit] if credit else None,
        "dataSource": [entry("Data Source", "Archive")],
        "objectRights": [entry("Rights", "CC0")],
        "notes": [entry("Note", f"note {i}.{j}") for j in range(notes)] if notes else None,
        "physicalDescription": [entry("Medium", f"wood {i}.{j}") for j in range(phys)]
        if phys else None,
        "name": [entry("Manufacturer", f"Maker {i}.{j}") for j in range(names)] if names else None,
        "setName": [entry("Set", f"set {i}")][:setname] if setname else None,
    }
    return {
        "id": f"rec-{i}", "unitCode": "UNIT", "type": "object", "url": f"rec:{i}",
        "title": f"Object's {i}", "hash": f"h{i}", "docSignature": f"d{i}",
        "timestamp": 1_600_000_000 + i, "lastTimeUpdated": 1_700_000_000 + i,
        "content": {
            "freetext": ft if freetext else None,
            "indexedStructured": {
                "object_type": object_type if object_type is not None else ["Model"],
                "place": ["Here"], "usage_flag": ["Flight"],
                "geoLocation": geo if geo is not None else [
                    {"L2": {"type": "Country", "content": "Nowhere"}}],
            },
            "descriptiveNonRepeating": {"online_media": {"media": media}}
            if media is not None else None,
        },
    }


def three_records():
    r0 = record(0, notes=2, phys=1, names=1,
                media=[medium(0, [resource("u1"), resource("u2")]), medium(1, [resource("u3")])],
                geo=[{"L2": {"type": "Country", "content": "A"}},
                     {"L2": {"type": "Region", "content": "B"}}])
    r1 = record(1, notes=0, phys=0, names=0, credit=0, setname=0, media=None, geo=[],
                object_type=[])
    r1["content"]["indexedStructured"]["geoLocation"] = None
    r2 = record(2, notes=2, phys=2, names=2,
                media=[medium(3, [resource("u4")], guid=None),
                       medium(4, [resource("u1"), resource("u5", width=None, dims=False)])],
                geo=[{"L2": None}, {"L2": {"type": "Region", "content": "C"}}])
    r2["content"]["freetext"]["notes"][0]["label"] = None
    return [r0, r1, r2]


def records_df(spark, recs, file="part-0"):
    """Records as a DataFrame, in list order, with storage-order columns."""
    schema = StructType([*RECORD_SCHEMA.fields, StructField(FILE_COL, StringType()),
                         StructField(ROW_COL, LongType())])
    rows = [{**copy.deepcopy(r), FILE_COL: file, ROW_COL: i} for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, schema)
