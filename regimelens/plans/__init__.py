"""Jobs over a folder of tables.

Each job takes a session and the folder holding the landed and stored tables
(``assets``, ``quote_messages``, ``provider_responses``, ``stored_quotes``,
``stored_features``, ``stored_regime``, ``stored_contribs``), runs the
operators and returns its result as a DataFrame. Jobs that produce tables
write them under ``out_dir`` (a fresh folder under ``spark.checkpoint.dir``
when not given) and return what they wrote, read back.
"""
