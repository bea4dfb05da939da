"""Column names, sentinel values and limits shared by the source files and the warehouse."""

# Candidate key columns that identify a row's subject, in order of preference.
KEY_CANDIDATES = ("SEQN", "SAMPLEID", "DRXFDCD", "DRXMC", "POOLID")

# The respondent key column and its label in the variable catalog.
RESPONDENT_KEY = "SEQN"
RESPONDENT_KEY_LABEL = "Respondent sequence number"

# The codebook description that marks a continuous variable, and the code for a missing value.
RANGE_MARKER = "Range of Values"
MISSING_CODE = "."

# The reason recorded in the exclusion list for restricted tables.
LIMITED_ACCESS_REASON = "Limited Access"

# Labels and table names are truncated to these lengths, in characters.
MAX_LABEL_LENGTH = 256
MAX_TABLE_NAME_LENGTH = 128

# The generated row ID column. It is not a survey variable, so it is not translated or cataloged.
ROW_ID = "row_id"
