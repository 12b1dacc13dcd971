"""Jobs: each reads the landing tables in a folder, composes operators into one plan and
returns the result as a DataFrame. Jobs that store tables or exports write them under
``out`` (default: a folder for the job under the session's shared folder) and return what
they wrote, as read back."""
