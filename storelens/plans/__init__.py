"""Job entry points. Each query function takes ``(spark, data_dir)``, reads the export tables
under ``data_dir`` and returns a lazy DataFrame; writers take an output location as well."""
