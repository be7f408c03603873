"""Jobs that take a session and a folder of landed dumps and return DataFrames."""
