WITH pts AS MATERIALIZED (SELECT vec_id AS point_id, embedding::DOUBLE[] AS v, label FROM embeddings),
c0 AS MATERIALIZED (SELECT vec_id::INTEGER AS cluster_id, embedding::DOUBLE[] AS v FROM embeddings WHERE vec_id < 10),
a1 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c0 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c1 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a1 GROUP BY cluster_id),
a2 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c1 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c2 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a2 GROUP BY cluster_id),
a3 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c2 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c3 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a3 GROUP BY cluster_id),
a4 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c3 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c4 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a4 GROUP BY cluster_id),
a5 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c4 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c5 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a5 GROUP BY cluster_id),
a6 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c5 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c6 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a6 GROUP BY cluster_id),
a7 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c6 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c7 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a7 GROUP BY cluster_id),
a8 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c7 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c8 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a8 GROUP BY cluster_id),
a9 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c8 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c9 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a9 GROUP BY cluster_id),
a10 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c9 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c10 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a10 GROUP BY cluster_id),
a11 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c10 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c11 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a11 GROUP BY cluster_id),
a12 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c11 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c12 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a12 GROUP BY cluster_id),
a13 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c12 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c13 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a13 GROUP BY cluster_id),
a14 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c13 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c14 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a14 GROUP BY cluster_id),
a15 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]) AS d2
  FROM pts p, c14 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) + (p.v[4] - c.v[4]) * (p.v[4] - c.v[4]) + (p.v[5] - c.v[5]) * (p.v[5] - c.v[5]) + (p.v[6] - c.v[6]) * (p.v[6] - c.v[6]) + (p.v[7] - c.v[7]) * (p.v[7] - c.v[7]) + (p.v[8] - c.v[8]) * (p.v[8] - c.v[8]) + (p.v[9] - c.v[9]) * (p.v[9] - c.v[9]) + (p.v[10] - c.v[10]) * (p.v[10] - c.v[10]) + (p.v[11] - c.v[11]) * (p.v[11] - c.v[11]) + (p.v[12] - c.v[12]) * (p.v[12] - c.v[12]) + (p.v[13] - c.v[13]) * (p.v[13] - c.v[13]) + (p.v[14] - c.v[14]) * (p.v[14] - c.v[14]) + (p.v[15] - c.v[15]) * (p.v[15] - c.v[15]) + (p.v[16] - c.v[16]) * (p.v[16] - c.v[16]) + (p.v[17] - c.v[17]) * (p.v[17] - c.v[17]) + (p.v[18] - c.v[18]) * (p.v[18] - c.v[18]) + (p.v[19] - c.v[19]) * (p.v[19] - c.v[19]) + (p.v[20] - c.v[20]) * (p.v[20] - c.v[20]) + (p.v[21] - c.v[21]) * (p.v[21] - c.v[21]) + (p.v[22] - c.v[22]) * (p.v[22] - c.v[22]) + (p.v[23] - c.v[23]) * (p.v[23] - c.v[23]) + (p.v[24] - c.v[24]) * (p.v[24] - c.v[24]) + (p.v[25] - c.v[25]) * (p.v[25] - c.v[25]) + (p.v[26] - c.v[26]) * (p.v[26] - c.v[26]) + (p.v[27] - c.v[27]) * (p.v[27] - c.v[27]) + (p.v[28] - c.v[28]) * (p.v[28] - c.v[28]) + (p.v[29] - c.v[29]) * (p.v[29] - c.v[29]) + (p.v[30] - c.v[30]) * (p.v[30] - c.v[30]) + (p.v[31] - c.v[31]) * (p.v[31] - c.v[31]) + (p.v[32] - c.v[32]) * (p.v[32] - c.v[32]) + (p.v[33] - c.v[33]) * (p.v[33] - c.v[33]) + (p.v[34] - c.v[34]) * (p.v[34] - c.v[34]) + (p.v[35] - c.v[35]) * (p.v[35] - c.v[35]) + (p.v[36] - c.v[36]) * (p.v[36] - c.v[36]) + (p.v[37] - c.v[37]) * (p.v[37] - c.v[37]) + (p.v[38] - c.v[38]) * (p.v[38] - c.v[38]) + (p.v[39] - c.v[39]) * (p.v[39] - c.v[39]) + (p.v[40] - c.v[40]) * (p.v[40] - c.v[40]) + (p.v[41] - c.v[41]) * (p.v[41] - c.v[41]) + (p.v[42] - c.v[42]) * (p.v[42] - c.v[42]) + (p.v[43] - c.v[43]) * (p.v[43] - c.v[43]) + (p.v[44] - c.v[44]) * (p.v[44] - c.v[44]) + (p.v[45] - c.v[45]) * (p.v[45] - c.v[45]) + (p.v[46] - c.v[46]) * (p.v[46] - c.v[46]) + (p.v[47] - c.v[47]) * (p.v[47] - c.v[47]) + (p.v[48] - c.v[48]) * (p.v[48] - c.v[48]) + (p.v[49] - c.v[49]) * (p.v[49] - c.v[49]) + (p.v[50] - c.v[50]) * (p.v[50] - c.v[50]) + (p.v[51] - c.v[51]) * (p.v[51] - c.v[51]) + (p.v[52] - c.v[52]) * (p.v[52] - c.v[52]) + (p.v[53] - c.v[53]) * (p.v[53] - c.v[53]) + (p.v[54] - c.v[54]) * (p.v[54] - c.v[54]) + (p.v[55] - c.v[55]) * (p.v[55] - c.v[55]) + (p.v[56] - c.v[56]) * (p.v[56] - c.v[56]) + (p.v[57] - c.v[57]) * (p.v[57] - c.v[57]) + (p.v[58] - c.v[58]) * (p.v[58] - c.v[58]) + (p.v[59] - c.v[59]) * (p.v[59] - c.v[59]) + (p.v[60] - c.v[60]) * (p.v[60] - c.v[60]) + (p.v[61] - c.v[61]) * (p.v[61] - c.v[61]) + (p.v[62] - c.v[62]) * (p.v[62] - c.v[62]) + (p.v[63] - c.v[63]) * (p.v[63] - c.v[63]) + (p.v[64] - c.v[64]) * (p.v[64] - c.v[64]), c.cluster_id) = 1),
c15 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*), sum(v[4]) / count(*), sum(v[5]) / count(*), sum(v[6]) / count(*), sum(v[7]) / count(*), sum(v[8]) / count(*), sum(v[9]) / count(*), sum(v[10]) / count(*), sum(v[11]) / count(*), sum(v[12]) / count(*), sum(v[13]) / count(*), sum(v[14]) / count(*), sum(v[15]) / count(*), sum(v[16]) / count(*), sum(v[17]) / count(*), sum(v[18]) / count(*), sum(v[19]) / count(*), sum(v[20]) / count(*), sum(v[21]) / count(*), sum(v[22]) / count(*), sum(v[23]) / count(*), sum(v[24]) / count(*), sum(v[25]) / count(*), sum(v[26]) / count(*), sum(v[27]) / count(*), sum(v[28]) / count(*), sum(v[29]) / count(*), sum(v[30]) / count(*), sum(v[31]) / count(*), sum(v[32]) / count(*), sum(v[33]) / count(*), sum(v[34]) / count(*), sum(v[35]) / count(*), sum(v[36]) / count(*), sum(v[37]) / count(*), sum(v[38]) / count(*), sum(v[39]) / count(*), sum(v[40]) / count(*), sum(v[41]) / count(*), sum(v[42]) / count(*), sum(v[43]) / count(*), sum(v[44]) / count(*), sum(v[45]) / count(*), sum(v[46]) / count(*), sum(v[47]) / count(*), sum(v[48]) / count(*), sum(v[49]) / count(*), sum(v[50]) / count(*), sum(v[51]) / count(*), sum(v[52]) / count(*), sum(v[53]) / count(*), sum(v[54]) / count(*), sum(v[55]) / count(*), sum(v[56]) / count(*), sum(v[57]) / count(*), sum(v[58]) / count(*), sum(v[59]) / count(*), sum(v[60]) / count(*), sum(v[61]) / count(*), sum(v[62]) / count(*), sum(v[63]) / count(*), sum(v[64]) / count(*)] AS v, count(*) AS n FROM a15 GROUP BY cluster_id),
rnd AS (SELECT 1 AS r, (SELECT count(*) FROM c0) AS k_in,
  (SELECT count(*) FROM c0) - (SELECT count(*) FROM c1) AS vanished,
  (SELECT count(*) FROM c1 JOIN c0 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c1.v) + 1), lambda i: (c1.v[i] - o.v[i]) * (c1.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a1) AS cost
UNION ALL
SELECT 2 AS r, (SELECT count(*) FROM c1) AS k_in,
  (SELECT count(*) FROM c1) - (SELECT count(*) FROM c2) AS vanished,
  (SELECT count(*) FROM c2 JOIN c1 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c2.v) + 1), lambda i: (c2.v[i] - o.v[i]) * (c2.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a2) AS cost
UNION ALL
SELECT 3 AS r, (SELECT count(*) FROM c2) AS k_in,
  (SELECT count(*) FROM c2) - (SELECT count(*) FROM c3) AS vanished,
  (SELECT count(*) FROM c3 JOIN c2 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c3.v) + 1), lambda i: (c3.v[i] - o.v[i]) * (c3.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a3) AS cost
UNION ALL
SELECT 4 AS r, (SELECT count(*) FROM c3) AS k_in,
  (SELECT count(*) FROM c3) - (SELECT count(*) FROM c4) AS vanished,
  (SELECT count(*) FROM c4 JOIN c3 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c4.v) + 1), lambda i: (c4.v[i] - o.v[i]) * (c4.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a4) AS cost
UNION ALL
SELECT 5 AS r, (SELECT count(*) FROM c4) AS k_in,
  (SELECT count(*) FROM c4) - (SELECT count(*) FROM c5) AS vanished,
  (SELECT count(*) FROM c5 JOIN c4 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c5.v) + 1), lambda i: (c5.v[i] - o.v[i]) * (c5.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a5) AS cost
UNION ALL
SELECT 6 AS r, (SELECT count(*) FROM c5) AS k_in,
  (SELECT count(*) FROM c5) - (SELECT count(*) FROM c6) AS vanished,
  (SELECT count(*) FROM c6 JOIN c5 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c6.v) + 1), lambda i: (c6.v[i] - o.v[i]) * (c6.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a6) AS cost
UNION ALL
SELECT 7 AS r, (SELECT count(*) FROM c6) AS k_in,
  (SELECT count(*) FROM c6) - (SELECT count(*) FROM c7) AS vanished,
  (SELECT count(*) FROM c7 JOIN c6 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c7.v) + 1), lambda i: (c7.v[i] - o.v[i]) * (c7.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a7) AS cost
UNION ALL
SELECT 8 AS r, (SELECT count(*) FROM c7) AS k_in,
  (SELECT count(*) FROM c7) - (SELECT count(*) FROM c8) AS vanished,
  (SELECT count(*) FROM c8 JOIN c7 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c8.v) + 1), lambda i: (c8.v[i] - o.v[i]) * (c8.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a8) AS cost
UNION ALL
SELECT 9 AS r, (SELECT count(*) FROM c8) AS k_in,
  (SELECT count(*) FROM c8) - (SELECT count(*) FROM c9) AS vanished,
  (SELECT count(*) FROM c9 JOIN c8 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c9.v) + 1), lambda i: (c9.v[i] - o.v[i]) * (c9.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a9) AS cost
UNION ALL
SELECT 10 AS r, (SELECT count(*) FROM c9) AS k_in,
  (SELECT count(*) FROM c9) - (SELECT count(*) FROM c10) AS vanished,
  (SELECT count(*) FROM c10 JOIN c9 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c10.v) + 1), lambda i: (c10.v[i] - o.v[i]) * (c10.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a10) AS cost
UNION ALL
SELECT 11 AS r, (SELECT count(*) FROM c10) AS k_in,
  (SELECT count(*) FROM c10) - (SELECT count(*) FROM c11) AS vanished,
  (SELECT count(*) FROM c11 JOIN c10 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c11.v) + 1), lambda i: (c11.v[i] - o.v[i]) * (c11.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a11) AS cost
UNION ALL
SELECT 12 AS r, (SELECT count(*) FROM c11) AS k_in,
  (SELECT count(*) FROM c11) - (SELECT count(*) FROM c12) AS vanished,
  (SELECT count(*) FROM c12 JOIN c11 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c12.v) + 1), lambda i: (c12.v[i] - o.v[i]) * (c12.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a12) AS cost
UNION ALL
SELECT 13 AS r, (SELECT count(*) FROM c12) AS k_in,
  (SELECT count(*) FROM c12) - (SELECT count(*) FROM c13) AS vanished,
  (SELECT count(*) FROM c13 JOIN c12 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c13.v) + 1), lambda i: (c13.v[i] - o.v[i]) * (c13.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a13) AS cost
UNION ALL
SELECT 14 AS r, (SELECT count(*) FROM c13) AS k_in,
  (SELECT count(*) FROM c13) - (SELECT count(*) FROM c14) AS vanished,
  (SELECT count(*) FROM c14 JOIN c13 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c14.v) + 1), lambda i: (c14.v[i] - o.v[i]) * (c14.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a14) AS cost
UNION ALL
SELECT 15 AS r, (SELECT count(*) FROM c14) AS k_in,
  (SELECT count(*) FROM c14) - (SELECT count(*) FROM c15) AS vanished,
  (SELECT count(*) FROM c15 JOIN c14 o USING (cluster_id) WHERE sqrt(list_reduce(list_transform(range(1, len(c15.v) + 1), lambda i: (c15.v[i] - o.v[i]) * (c15.v[i] - o.v[i])), lambda x, y: x + y)) <= 1e-6) AS n_converged,
  (SELECT sum(d2) FROM a15) AS cost),
stop AS (SELECT coalesce(min(r) FILTER (WHERE vanished = 0 AND n_converged = k_in), 15) AS s FROM rnd),
lab AS (SELECT 1 AS r, point_id, cluster_id FROM a1
UNION ALL
SELECT 2 AS r, point_id, cluster_id FROM a2
UNION ALL
SELECT 3 AS r, point_id, cluster_id FROM a3
UNION ALL
SELECT 4 AS r, point_id, cluster_id FROM a4
UNION ALL
SELECT 5 AS r, point_id, cluster_id FROM a5
UNION ALL
SELECT 6 AS r, point_id, cluster_id FROM a6
UNION ALL
SELECT 7 AS r, point_id, cluster_id FROM a7
UNION ALL
SELECT 8 AS r, point_id, cluster_id FROM a8
UNION ALL
SELECT 9 AS r, point_id, cluster_id FROM a9
UNION ALL
SELECT 10 AS r, point_id, cluster_id FROM a10
UNION ALL
SELECT 11 AS r, point_id, cluster_id FROM a11
UNION ALL
SELECT 12 AS r, point_id, cluster_id FROM a12
UNION ALL
SELECT 13 AS r, point_id, cluster_id FROM a13
UNION ALL
SELECT 14 AS r, point_id, cluster_id FROM a14
UNION ALL
SELECT 15 AS r, point_id, cluster_id FROM a15)
SELECT point_id AS vec_id, cluster_id, r::INTEGER AS rounds FROM lab, stop WHERE r = s
