"""Small synthetic test tables that consist mostly of edge cases.

Values are drawn from tiny pools so that ties, duplicates, nulls and dangling foreign keys are
common, and the export lines are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import full_id, make_short_id

DELIVERY_DATES = [date(2024, 9, 15), date(2024, 9, 29)]
TIMESTAMPS = [
    datetime(2021, 1, 5),
    datetime(2024, 2, 29, 9, 59, 59, 999000),
    datetime(2024, 2, 29, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 22, 23),
    datetime(2024, 7, 31, 23, 59, 59, 999000),
    datetime(2024, 8, 1),
    datetime(2024, 8, 31, 10),
]
MONEY_VALUES = [
    Decimal(v)
    for v in ("0", "-4.50", "0.19", "0.20", "2", "2", "2", "20", "20.01", "2500")
]
STATUSES = ["FINISHED", "FINISHED", "REJECTED", "REJECTED ", "finished", "PENDING"]
BRAND_CODES = ["ACME", "acme", "BOLT", "CAFÉ NOIR", "DUNE", "ELM", "", " "]
UNMATCHED_BRAND_CODES = [
    " Acme ",
    "ACNE",
    "CAFE NOIR",
    "BLOT",
    "DUNES & CO",
    "😀LM",
    "FORMER",
    "E",
]
BRAND_NAMES = [
    "Acme",
    "Acme",
    "acme ",
    "Acme Farms",
    "Bolt",
    "Café  Noir",
    "Dune",
    "Elm",
    " ",
    "Farms",
]
DESCRIPTION_WORDS = [
    "acme",
    "ACME",
    "Farms",
    "bolt",
    "café",
    "NOIR",
    "dune,",
    "elm",
    "tea",
    "rice",
    "",
    "9oz",
]
BARCODES = [f"{number:03}" for number in range(40)]
# Items with no receipt lines, so barcode correction chains can terminate at their barcodes.
UNSOLD_ITEMS = [
    {"_id": make_short_id("e", 100 + n), "barcode": BARCODES[n]} for n in (28, 36)
]

# JSON values that are invalid for every column, sit on a type boundary, or cast unexpectedly.
EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "0",
        "-0.0",
        "0e0",
        "2.9",
        "-2.9",
        "2.675",
        "1.005e0",
        "1e2",
        "1e30",
    ),
    *("2147483647.5", "2147483648", "-2147483648", "99999999.994", "99999999.995"),
    *(
        '""',
        '" "',
        '"false"',
        '"0"',
        '" +7 "',
        '"7.0"',
        '"1e2"',
        '".5"',
        '"5."',
        '"-2.675"',
    ),
    *(
        '"1,5"',
        '"1_0"',
        '"NaN"',
        '"7\\n"',
        '"\\t7"',
        '"٧"',
        '"99999999999"',
        '"0x10"',
        '"1d"',
    ),
    *(
        "[]",
        "{}",
        "[0]",
        '{"a":1}',
        '"W\\u0049"',
        '"😀😀"',
        '"straße"',
        f'"{"ß" * 11}"',
    ),
    *(f'"{"x" * length}"' for length in (50, 51, 100, 101)),
    *(
        '{"$date":0}',
        '{"$date":null}',
        '{"$date":-1}',
        '{"$date":1.5}',
        '{"$date":1.7e12}',
    ),
    *('{"$date":"1700000000000"}', '{"$date":true}', '{"$date":1700000000000.0,"x":1}'),
    *(
        f'{{"$date":{ms}}}'
        for ms in (-62135596800000, -62135596800001, 253402300799999, 10**20)
    ),
    *(
        '{"$id":null}',
        '{"$id":{}}',
        '{"$id":{"$oid":null}}',
        '{"$id":{"$oid":7}}',
        '{"$id":"x"}',
    ),
    *(
        f'"{full_id("A", 1)}"',
        f'"{full_id("a", 1)}\\n"',
        f'"{full_id("a", 1)[:-1]}\\n"',
        "1" * 24,
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    dice = _RandomDataGenerator(seed)
    receipts, lines = _generate_fact_rows(dice)
    return {
        "dim_users": [_generate_user(dice, index) for index in range(14)],
        "dim_brands": [_generate_brand(dice, index) for index in range(14)],
        "dim_items": [_generate_item(dice, index) for index in range(30)]
        + UNSOLD_ITEMS,
        "fact_receipts": receipts,
        "fact_receipt_items": lines,
        "user_export": _generate_export_rows(dice, _generate_user_json, 160),
        "brand_export": _generate_export_rows(dice, _generate_brand_json, 160),
        "receipt_export": _generate_export_rows(dice, _generate_receipt_json, 400),
        "brand_code_history": 2
        * [_generate_brand_code_period(dice) for _ in range(40)],
        "barcode_catalog": [_generate_listing(dice) for _ in range(80)],
        "delete_requests": 2 * [_generate_request(dice, index) for index in range(30)],
        "user_mends": _generate_corrections(dice, _generate_user_json, 160),
        "brand_mends": _generate_corrections(dice, _generate_brand_json, 160),
        "receipt_mends": _generate_corrections(dice, _generate_receipt_json, 400),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def link(self, prefix: str, count: int):
        return self.maybe([make_short_id(prefix, index) for index in range(count)])

    def source_id(self, prefix: str, count: int) -> str:
        raw_id = full_id(
            prefix, self.randrange(count), self.choice(["00000000"] * 3 + ["ffffffff"])
        )
        return raw_id.upper() if self.random() < 0.1 else raw_id

    def wrapped_time(self) -> dict:
        return {
            "$date": (self.choice(TIMESTAMPS) - datetime(1970, 1, 1))
            // timedelta(milliseconds=1)
        }

    def json_object(self, fields: dict[str, object], **raw_fields: str) -> str:
        """Serialize the fields in random order, omitting some and giving others edge-case values."""
        serialized_fields = {
            name: json.dumps(v, ensure_ascii=self.random() < 0.5)
            for name, v in fields.items()
        }
        pairs = [
            f'"{name}":{self.choice(EDGE_CASE_JSON_VALUES) if self.random() < 0.04 else text}'
            for name, text in {**serialized_fields, **raw_fields}.items()
            if self.random() > 0.08
        ]
        self.shuffle(pairs)
        return "{" + self.choice([",", " , "]).join(pairs) + "}"


def _generate_user(dice: _RandomDataGenerator, index: int) -> dict:
    return {
        "_id": make_short_id("a", index),
        "state": dice.maybe(["WI", ""]),
        "createddate": [*TIMESTAMPS, None][index % 9],
        "lastlogin": dice.maybe([None, *TIMESTAMPS]),
        "role": dice.maybe(["CONSUMER"]),
        "active": dice.maybe([True, False]),
        "sign_up_source": dice.maybe(["Email", "email", ""]),
    }


def _generate_brand(dice: _RandomDataGenerator, index: int) -> dict:
    return {
        "_id": make_short_id("b", index),
        "barcode": dice.maybe(BARCODES[:20]),
        "brand_code": dice.maybe([None, *BRAND_CODES]),
        "category": dice.maybe(["Drinks", "Pantry"]),
        "cpg": dice.link("d", 2),
        "name": BRAND_NAMES[index % len(BRAND_NAMES)],
    }


def _generate_item(dice: _RandomDataGenerator, index: int) -> dict:
    description = " ".join(dice.choices(DESCRIPTION_WORDS, k=dice.randrange(9)))
    return {
        "_id": make_short_id("e", index),
        "barcode": BARCODES[index % 28],
        "description": dice.maybe([description] * 9 + ["UNKNOWN"]),
        "category": dice.maybe(["Drinks", "Pantry", ""]),
        "brand_id": dice.link("b", 16) if index % 3 else None,
    }


def _generate_fact_rows(dice: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    """Generate receipts and lines, including rescans of the previous receipt and duplicate loads."""
    receipts, lines, basket = [], [], []
    date_columns = (
        "date_scanned",
        "create_date",
        "modify_date",
        "finished_date",
        "points_awarded_date",
    )
    for index in range(130):
        receipt = {
            "_id": make_short_id("c", index),
            "user_id": dice.link("a", 16),
            **{
                name: dice.maybe(TIMESTAMPS)
                for name in ("purchase_date", *date_columns)
            },
            "points_earned": dice.maybe(MONEY_VALUES),
            "purchased_item_count": dice.maybe([0, -1, 1, 1, 2, 2, 3, 2**31 - 1]),
            "total_spent": dice.maybe([*MONEY_VALUES, Decimal("99999999.99")]),
            "rewards_receipt_status": dice.maybe(STATUSES),
        }
        if receipts and dice.random() < 0.25:
            receipt.update(
                {name: receipts[-1][name] for name in ("purchase_date", "total_spent")}
            )
        else:
            basket = [
                _generate_receipt_line(dice)
                for _ in range(dice.choice([0, 1, 1, 2, 3, 9]))
            ]
        receipt_id = dice.choice([receipt["_id"]] * 15 + [None])
        loaded_lines = (
            basket * dice.choice([1, 1, 2, 3, 4]) + basket[: dice.random() < 0.2]
        )
        lines += [{**line, "receipt_id": receipt_id} for line in loaded_lines]
        if index % 10:
            receipts.append(receipt)
    dice.shuffle(lines)
    return receipts, [
        {**line, "_id": make_short_id("f", index)} for index, line in enumerate(lines)
    ]


def _generate_receipt_line(dice: _RandomDataGenerator) -> dict:
    item_index = dice.randrange(32)
    flagged_barcodes = [BARCODES[(item_index * item_index + 3) % 37]] * 5 + [
        "",
        BARCODES[item_index],
        BARCODES[0],
    ]
    return {
        "item_id": dice.maybe([make_short_id("e", item_index)]),
        "final_price": dice.maybe(MONEY_VALUES),
        "item_price": dice.maybe(MONEY_VALUES),
        "quantity_purchased": dice.maybe([1, 1, 1, 2, 0, -1]),
        "user_flagged_barcode": dice.maybe(flagged_barcodes),
        "user_flagged_new_item": dice.maybe([False, False, True]),
        "user_flagged_price": dice.maybe([None, *MONEY_VALUES]),
        "needs_review": dice.maybe([False, False, True]),
        "rewards_group": dice.maybe(["", "null"]),
    }


def _generate_brand_code_period(dice: _RandomDataGenerator) -> dict:
    return {
        "brand_code": dice.maybe([*BRAND_CODES, "FORMER"]),
        "brand_id": dice.link("b", 16),
        "valid_from": dice.maybe(TIMESTAMPS),
        "valid_to": dice.maybe([None, *TIMESTAMPS]),
    }


def _generate_listing(dice: _RandomDataGenerator) -> dict:
    return {
        "barcode": dice.maybe([*BARCODES, "3"]),
        "brand_code": dice.maybe([*BRAND_CODES, "FORMER", "NONE"]),
        "listed_at": dice.maybe(TIMESTAMPS[:2]),
    }


def _generate_request(dice: _RandomDataGenerator, request_id: int) -> dict:
    entity_specs = [
        ("user", "a", 16),
        ("brand", "b", 16),
        ("receipt", "c", 40),
        ("item", "e", 32),
    ]
    entity, prefix, count = dice.choice(entity_specs)
    return {
        "request_id": request_id,
        "entity": dice.maybe([entity, entity, entity, entity.upper(), "user"]),
        "target_id": dice.link(prefix, count),
    }


def _generate_export_rows(
    dice: _RandomDataGenerator, generate_json, count: int
) -> list[dict]:
    """Generate shuffled export rows, some with delivery dates out of line-number order."""
    rows = []
    for index in range(count):
        line = generate_json(dice)
        malformed_lines = [
            *(
                "",
                " \t",
                "null",
                "7",
                line[:-1],
                line[5:],
                line[:-1] + ",}",
                line.replace('"', "'"),
            ),
            *(
                line + line,
                f"{line},{line}",
                line + ",",
                line + "]",
                line + " x",
                f"[{line}]",
            ),
        ]
        line = dice.choice(
            malformed_lines if dice.random() < 0.1 else [line] * 9 + [f" \t{line}\r"]
        )
        delivery_index = (index * 2 >= count) != (dice.random() < 0.05)
        rows.append(
            {
                "line_no": index * 3,
                "delivered_on": DELIVERY_DATES[delivery_index],
                "raw_line": line,
            }
        )
    dice.shuffle(rows)
    return rows


def _generate_corrections(
    dice: _RandomDataGenerator, generate_json, count: int
) -> list[dict]:
    """Generate corrections for random lines, valid or not. Some are malformed; all appear twice."""
    raw_lines = (
        dice.maybe([row["raw_line"]])
        for row in _generate_export_rows(dice, generate_json, count)
    )
    return 2 * [
        {
            "mend_id": index,
            "line_no": dice.maybe(range(0, 3 * count, 3)),
            "raw_line": raw_line,
        }
        for index, raw_line in enumerate(raw_lines)
    ]


def _generate_user_json(dice: _RandomDataGenerator) -> str:
    fields = {
        "_id": {"$oid": dice.source_id("a", 40)},
        "state": dice.choice(["WI", "IA"]),
        "createdDate": dice.wrapped_time(),
        "lastLogin": dice.wrapped_time(),
        "role": dice.choice(["consumer", "Staff"]),
        "active": dice.maybe([True, False]),
        "signUpSource": "Email",
        "State": "not a member that counts",
    }
    return dice.json_object(fields)


def _generate_brand_json(dice: _RandomDataGenerator) -> str:
    fields = {
        "_id": {"$oid": dice.source_id("b", 90)},
        "barcode": dice.maybe([f"{dice.randrange(120):03}"]),
        "brandCode": dice.choice([*BRAND_CODES, *UNMATCHED_BRAND_CODES] + [None] * 10),
        "category": "Drinks",
        "categoryCode": "DRINKS",
        "cpg": {"$id": {"$oid": dice.source_id("d", 3)}, "$ref": "makers"},
        "topBrand": dice.maybe([True, False]),
        "name": dice.choice(BRAND_NAMES),
    }
    return dice.json_object(fields)


def _generate_receipt_json(dice: _RandomDataGenerator) -> str:
    date_fields = (
        "purchaseDate",
        "dateScanned",
        "createDate",
        "modifyDate",
        "finishedDate",
    )
    fields = {
        "_id": {"$oid": dice.source_id("c", 260)},
        "userId": dice.maybe([dice.source_id("a", 14), dice.source_id("a", 50)]),
        **{name: dice.wrapped_time() for name in (*date_fields, "pointsAwardedDate")},
        "pointsEarned": "5.0",
        "bonusPointsEarned": 5,
        "bonusPointsEarnedReason": 'A "gift", {really}',
        "purchasedItemCount": dice.choice([1, "2"]),
        "totalSpent": str(dice.choice(MONEY_VALUES)),
        "rewardsReceiptStatus": dice.maybe(STATUSES),
    }
    items = [
        (
            dice.choice(EDGE_CASE_JSON_VALUES)
            if dice.random() < 0.1
            else _generate_receipt_item_json(dice)
        )
        for _ in range(dice.randrange(5))
    ]
    return dice.json_object(fields, rewardsReceiptItemList=f"[{', '.join(items)}]")


def _generate_receipt_item_json(dice: _RandomDataGenerator) -> str:
    fields = {
        "barcode": dice.choice([dice.choice(BARCODES), str(dice.randrange(200))]),
        "description": dice.maybe(["Tea ] }", "Rice"]),
        "category": "Pantry",
        "brandCode": dice.maybe([*BRAND_CODES, *UNMATCHED_BRAND_CODES]),
        "finalPrice": dice.choice(["2.675", 1, -0.005]),
        "itemPrice": "2.00",
        "quantityPurchased": 2,
        "userFlaggedBarcode": "007",
        "userFlaggedPrice": 3.5,
        "userFlaggedQuantity": "3",
        "rewardsGroup": "Tea",
        "rewardsProductPartnerId": dice.maybe([dice.source_id("d", 3)]),
        dice.choice(["printedRow"] * 9 + ["brandId"]): 1,
    }
    flags = {
        name: dice.choice(EDGE_CASE_JSON_VALUES[:40])
        for name in ("userFlaggedNewItem", "needsReview")
    }
    return dice.json_object(fields, **flags)
