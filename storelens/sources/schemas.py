"""Fixed schemas of the input tables. Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_INFO = _schema(("shop_id", _L), ("name", _S), ("category", _S), ("age", _S), ("style", _S))
USER_INFO = _schema(("user_id", _S), ("os", _S), ("age", _L))
GOODS_INFO = _schema(("goods_id", _L), ("timestamp", _TS), ("shop_id", _L), ("category", _S),
                     ("price", _L), ("image_type", _S), ("image_width", _L), ("image_height", _L))
USER_EVENT_LOGS = _schema(("timestamp", _TS), ("user_id", _S), ("event_origin", _S),
                          ("event_name", _S), ("event_goods_id", _L), ("event_shop_id", _L))
ORDER_INFO = _schema(("timestamp", _TS), ("user_id", _S), ("goods_id", _L), ("shop_id", _L),
                     ("price", _L))
GOODS_CATALOG = _schema(("item_id", _S), ("name", _S), ("description", _S), ("cat_1", _S),
                        ("cat_2", _S), ("cat_3", _S))
ITEM_VECTORS = _schema(("item_id", _S), ("model_name", _S), ("normalized", T.BooleanType()),
                       ("e5_prefix", T.BooleanType()), ("max_length", T.IntegerType()),
                       ("embedding", T.ArrayType(T.FloatType())), ("encoded_at", _TS))
NEW_VECTORS = _schema(("vector_id", _L), *[(f.name, f.dataType) for f in ITEM_VECTORS])
MODEL_REPLIES = _schema(("item_id", _S), ("model_name", _S), ("task", _S),
                        ("attempt", T.IntegerType()), ("reply", _S), ("error", _S),
                        ("replied_at", _TS))

SCHEMAS = {
    "shop_info": SHOP_INFO,
    "user_info": USER_INFO,
    "goods_info": GOODS_INFO,
    "user_event_logs": USER_EVENT_LOGS,
    "order_info": ORDER_INFO,
    "goods_catalog": GOODS_CATALOG,
    "item_vectors": ITEM_VECTORS,
    "new_vectors": NEW_VECTORS,
    "model_replies": MODEL_REPLIES,
}

BEHAVIOUR_TABLES = ["user_info", "user_event_logs", "order_info", "goods_info", "shop_info"]
