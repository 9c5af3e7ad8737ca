$1 BETWEEN DATE '2016-09-04' AND DATE '2018-10-17'
