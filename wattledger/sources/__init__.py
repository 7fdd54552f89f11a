"""Data sources and sinks: directories, exports, databases and the warehouse."""
