"""Jobs: compositions of operators over the tables of a data folder.

Each job takes the session and the folder holding the input tables (and, where
it writes, an output folder; by default a fresh folder under the session's
shared work root) and returns its result as a DataFrame.
"""
