"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips schema inference, fixes column types for
every downstream job and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.session import ship_package

SPAN = "struct<start:int,end:int,label:string>"
BOX = "struct<label:string,topX:double,topY:double,bottomX:double,bottomY:double>"

SCHEMAS = {
    "markets": "market_id int, market_code string, market_name string, language_id int, "
               "language_code string, language_name string",
    "product_texts": "record_id bigint, pvid string, gtin string, market_id int, market string, "
                     "cat_l1 string, text string, claim_vegan int, claim_organic int, "
                     "claim_gluten_free int, claim_lactose_free int, claim_fairtrade int, "
                     "updated_at timestamp, extracted_at timestamp",
    "labelled_texts": "pvid string, text string, label string",
    "entity_truth": "pvid string, market string, text string, allergen array<string>, "
                    "ingredient array<string>",
    "image_annotations": f"image_url string, label array<{BOX}>, label_confidence array<double>, "
                         "image_width int, image_height int",
    "coco_exports": "export_id bigint, exported_at timestamp, "
                    "images array<struct<id:bigint,width:int,height:int,coco_url:string>>, "
                    "annotations array<struct<image_id:bigint,category_id:bigint,bbox:array<double>>>, "
                    "categories array<struct<id:bigint,name:string>>",
    "text_annotations": f"dataset string, _session_id string, text string, label string, "
                        f"accept array<string>, spans array<{SPAN}>, answer string, annotated_at timestamp",
    "phrase_patterns": "label string, pattern string",
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "run_metrics": "run_id bigint, model_name string, finished_at timestamp, metrics string",
    "model_scores": f"pvid string, run_id bigint, cats map<string,double>, ents array<{SPAN}>",
    "language_samples": "language string, text string",
    "market_deliveries": "row_id bigint, delivery_id bigint, delivered_at timestamp, market string, text string",
}

CLAIM_COLUMNS = ["claim_vegan", "claim_organic", "claim_gluten_free", "claim_lactose_free", "claim_fairtrade"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
