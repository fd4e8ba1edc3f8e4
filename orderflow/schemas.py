"""Record types of the order service and the defaults of absent JSON fields.

The service writes every record as one JSON document.  A field that is
absent from a document takes the default of its record type; these defaults
are part of the service's data model and are listed here together.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default values of absent fields, per record type (service data model).
DEFAULT_USER_ID = 1
DEFAULT_USER_NAME = "Marcos"
DEFAULT_USER_AGE = 34
DEFAULT_PAYMENT_METHOD = {"id": 1, "name": "cartao"}
DEFAULT_PRODUCT = {"id": 1, "name": "vacas leiteiras", "price": 22}
DEFAULT_ORDER_ID = 1
DEFAULT_CONTRACT_ID = 1
DEFAULT_QUANTITY = 1
DEFAULT_STATE = "CREATED"
DEFAULT_IS_FRAUD = False
DEFAULT_VERDICT_ID = 1
DEFAULT_PASS = False

# A user without a wallet opens one with this balance (whole units).
OPENING_BALANCE = 10_000

# Rule names as written into verdicts, in rule order (stage 0, 1, 2).
FRAUD_RULE = "FraudService"
INVENTORY_RULE = "InventoryService"
CREDIT_RULE = "FinancialService"
CONTRACTS_RULE = "ContractsService"
RULES = (FRAUD_RULE, INVENTORY_RULE, CREDIT_RULE)

# Order states.
CREATED = "CREATED"
VALIDATED = "VALIDATED"
FINISHED = "FINISHED"
FAILED_PREFIX = "FAILED"

PAYMENT_METHOD = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
PAYMENT_METHODS = T.ArrayType(PAYMENT_METHOD)
VERDICT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("analysedFrom", T.StringType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("pass", T.BooleanType()),
    ]
)
ANALYSIS = T.ArrayType(VERDICT)
PRODUCT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("price", T.IntegerType())]
)
USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("paymentMethods", PAYMENT_METHODS),
    ]
)
ORDER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", USER),
        T.StructField("product", PRODUCT),
        T.StructField("quantity", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("analysis", ANALYSIS),
        T.StructField("isFraud", T.BooleanType()),
    ]
)

# Raw broker log: one message per row.
RAW_LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Flat columns of a decoded order, as the jobs pass them around.
ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "user_name",
    "user_age",
    "payment_methods",
    "product_id",
    "product_name",
    "product_price",
    "quantity",
    "state",
    "analysis",
    "is_fraud",
]
VERDICT_COLUMNS = ["verdict_id", "analysed_from", "order_id", "pass"]
