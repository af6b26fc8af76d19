"""Jobs: complete questions and loads, each a function of a session and a data folder."""
