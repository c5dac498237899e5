"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and a job of the form ``job(spark, data_dir)`` that
applies it to the tables ``documents(doc_id, text, lang, source, n_chars)``, ``benchmark(item_id,
text)``, ``labels(doc_id, quality, toxic)`` and ``pages(page_id, url, html)`` of a data folder.
Nothing outside this subpackage imports it.
"""
