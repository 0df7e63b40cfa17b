"""JSON export of the nested timetable record, one document per slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellgrid.functions.parse import sec_to_hms
from bellgrid.operators.schedule import day_name

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def timetable_documents(enriched: DataFrame) -> DataFrame:
    """``id, document``: the API's JSON record of each enriched slot, nulls kept as null."""
    doc = F.struct(
        F.col("id").alias("id"),
        F.col("weekday").alias("jour"),
        day_name(F.col("weekday")).alias("jour_label"),
        sec_to_hms(F.col("start_sec")).alias("heure_debut"),
        sec_to_hms(F.col("end_sec")).alias("heure_fin"),
        F.date_format("valid_from", "yyyy-MM-dd").alias("semaine_debut"),
        F.date_format("valid_to", "yyyy-MM-dd").alias("semaine_fin"),
        F.col("recurring").alias("recurrent"),
        F.col("status").alias("statut"),
        F.date_format("created_at", TIMESTAMP_TEXT).alias("created_at"),
        F.date_format("updated_at", TIMESTAMP_TEXT).alias("updated_at"),
        F.struct(F.col("class_id").alias("id"), F.col("class_name").alias("nom"),
                 F.col("class_headcount").alias("effectif")).alias("classe"),
        F.struct(F.col("program_id").alias("id"), F.col("program_code").alias("code"),
                 F.col("program_label").alias("libelle"), F.col("program_color").alias("couleur")).alias("filiere"),
        F.struct(F.col("subject_id").alias("id"), F.col("subject_code").alias("code"),
                 F.col("subject_title").alias("intitule"), F.col("course_type").alias("type_cours")).alias("matiere"),
        F.struct(F.col("teacher_id").alias("id"), F.col("teacher_staff_no").alias("matricule"),
                 F.col("teacher_last_name").alias("nom"), F.col("teacher_first_name").alias("prenom")).alias("enseignant"),
        F.struct(F.col("room_id").alias("id"), F.col("room_code").alias("code"), F.col("room_type").alias("type"),
                 F.col("room_capacity").alias("capacite")).alias("salle"),
    )
    return enriched.select("id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


def export_json_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write one document per line as gzipped text files; return ``id, document`` read back from them.

    Documents repeat all keys and many values, so they take about a tenth of their length.
    """
    documents.select("document").write.mode("errorifexists").text(folder, compression="gzip")
    back = spark.read.text(folder)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("document"))
