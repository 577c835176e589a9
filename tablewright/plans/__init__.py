"""End-to-end jobs over a folder of input tables.

Each job takes a session and the folder that holds the input tables as
``<name>.parquet`` and returns a DataFrame.  Tables a job stores go into a
fresh folder under the session's shared folder, so repeated runs never
collide and a returned (lazy) result stays readable.
"""
