"""Operations on text corpora: language, toxicity and quality scoring,
de-duplication, decontamination, language-model scoring and packing.

Every operator takes a DataFrame of documents and returns a DataFrame.  Heavy
text work runs in Arrow batches inside Spark tasks (``text.annotate``); counts,
joins and grouping are Spark aggregations and shuffles.
"""
