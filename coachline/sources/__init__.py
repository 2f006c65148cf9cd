from coachline.sources.tables import SchemaMismatch, Station, read_table, station, table_path

__all__ = ["SchemaMismatch", "Station", "read_table", "station", "table_path"]
