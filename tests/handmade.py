"""Synthetic CSV inputs, small enough to compute the expected results by hand."""

from starmart.warehouse.columns import HEADERS

WEB_OFFERING = "G1,S1,Web,North,TN,Full,Kim,kim@example.com,MSc"
DATA_OFFERING = "G2,S2,Data,South,MA,Part,Lee,,BSc"
EXTRACT_CSV = f"""{",".join(HEADERS.values())}
Ana,F,1990-01-01,2,IT,{WEB_OFFERING},2024-01-01,2024-03-01,2024-03-10,100%,True
Bo,M,1992-01-01,4,Retail,{WEB_OFFERING},2024-01-01,2024-03-01,,50%,False
Cy,,,,,{DATA_OFFERING},2024-02-01,2024-04-01,,,
Ana,F,1/1/1990,2.0,IT,{DATA_OFFERING},2024-02-01,2024-04-01,2024-04-10,87.5%,True
Zo\N{LATIN SMALL LETTER E WITH ACUTE},M,1994-01-01,8,NA,{DATA_OFFERING},not a date,,,12.5%,False
"""

CSV_BY_TABLE = {
    "students": "student_id,name\n1,Alice\n2,Bob\n3,Cleo\n",
    "sessions": 'session_id,date,instructor,module\n10,2024-01-01, Kim,NA\n11,,"",\nx,,Lee,SQL\n',
    "attendance": 'student_id,session_id\n1,10\n1,10\n" 1 ",11.0\n2,99\n9,10\nx,10\n3,\n',
}
