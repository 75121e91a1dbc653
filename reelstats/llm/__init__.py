"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator and the query functions of (spark, data_dir)
that apply it to a whole table.  Tables that several later steps read are
written once under the shared folder (``spark.checkpoint.dir``).
"""
