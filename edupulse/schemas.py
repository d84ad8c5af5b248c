"""Record layouts of the landed log files and the captured message topics.

Each landed file holds one JSON object per line.  A ``RecordSpec`` names the file, the
detail table it loads into, the typed columns in their declared order, the columns that
must be present for a line to be accepted, and the score columns that are checked and
typed as exact decimals.  Field names keep their historical spellings
(``createtme``, ``sequece``) because the upstream exports use them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Type of a checked score column: 20 integer and 18 fractional digits, held exactly.
SCORE_TYPE = T.DecimalType(38, 18)


@dataclass(frozen=True)
class RecordSpec:
    file: str
    table: str
    ddl: str
    required: tuple[str, ...]
    scores: tuple[str, ...] = ()
    landing: str = "ods_catalog_lines"
    keys: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[tuple[str, str]]:
        out = []
        for part in re.split(r",\s*(?![^()]*\))", self.ddl):
            name, kind = part.split()
            out.append((name, kind))
        return out

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def entity_id(self) -> str:
        """The first field of the record: the id that names the entity."""
        return self.names[0]


def _spec(file, table, ddl, required=None, scores=(), landing="ods_catalog_lines", keys=()):
    ddl = " ".join(ddl.split())
    first = ddl.split(",")[0].split()[0]
    return RecordSpec(file, table, ddl, tuple(required or (first,)), tuple(scores), landing,
                      tuple(keys or (first,)))


# Member-side files (landed daily in ods_log_lines, lookups in ods_catalog_lines).
MEMBER = _spec(
    "member.log", "dwd_member",
    "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, "
    "lastlogin string, mailaddr string, memberlevel string, password string, paymoney string, "
    "phone string, qq string, register string, regupdatetime string, unitname string, "
    "userip string, zipcode string, dt string, dn string",
    landing="ods_log_lines")
REGTYPE = _spec(
    "memberRegtype.log", "dwd_member_regtype",
    "uid bigint, appkey string, appregurl string, bdp_uuid string, createtime string, "
    "isranreg string, regsource string, regsourcename string, websiteid bigint, dt string, dn string",
    landing="ods_log_lines")
PAYMENT = _spec(
    "pcentermempaymoney.log", "dwd_pcentermempaymoney",
    "uid bigint, paymoney string, siteid bigint, vip_id bigint, dt string, dn string",
    landing="ods_log_lines")
AD = _spec("baseadlog.log", "dwd_base_ad", "adid bigint, adname string, dn string",
           required=("adid", "dn"), keys=("adid", "dn"))
WEBSITE = _spec(
    "baswewebsite.log", "dwd_base_website",
    "siteid bigint, sitename string, siteurl string, delete bigint, createtime string, "
    "creator string, dn string",
    required=("siteid", "dn"), keys=("siteid", "dn"))
VIP_LEVEL = _spec(
    "pcenterMemViplevel.log", "dwd_vip_level",
    "vip_id bigint, vip_level string, start_time string, end_time string, last_modify_time string, "
    "max_free string, min_free string, next_level string, operator string, dn string",
    required=("vip_id", "dn"), keys=("vip_id", "dn"))

# Quiz catalog and answer files.
QZ_BUSINESS = _spec(
    "QzBusiness.log", "dwd_qz_business",
    "businessid bigint, businessname string, sequence string, status string, creator string, "
    "createtime string, siteid bigint, dt string, dn string")
QZ_CENTER = _spec(
    "QzCenter.log", "dwd_qz_center",
    "centerid bigint, centername string, centeryear string, centertype string, openstatus string, "
    "centerparam string, description string, creator string, createtime string, sequence string, "
    "provideuser string, centerviewtype string, stage string, dt string, dn string")
QZ_CENTER_PAPER = _spec(
    "QzCenterPaper.log", "dwd_qz_center_paper",
    "paperviewid bigint, centerid bigint, openstatus string, sequence string, creator string, "
    "createtime string, dt string, dn string",
    keys=("paperviewid", "centerid"))
QZ_CHAPTER = _spec(
    "QzChapter.log", "dwd_qz_chapter",
    "chapterid bigint, chapterlistid bigint, chaptername string, sequence string, showstatus string, "
    "creator string, createtime string, courseid bigint, chapternum bigint, outchapterid bigint, "
    "dt string, dn string")
QZ_CHAPTER_LIST = _spec(
    "QzChapterList.log", "dwd_qz_chapter_list",
    "chapterlistid bigint, chapterlistname string, courseid bigint, chapterallnum bigint, "
    "sequence string, status string, creator string, createtime string, dt string, dn string")
QZ_COURSE = _spec(
    "QzCourse.log", "dwd_qz_course",
    "courseid bigint, majorid bigint, coursename string, coursechapter string, sequence string, "
    "isadvc string, creator string, createtime string, status string, chapterlistid bigint, "
    "pointlistid bigint, dt string, dn string")
QZ_COURSE_EDUSUBJECT = _spec(
    "QzCourseEduSubject.log", "dwd_qz_course_edusubject",
    "courseeduid bigint, edusubjectid bigint, courseid bigint, creator string, createtime string, "
    "majorid bigint, dt string, dn string")
QZ_MAJOR = _spec(
    "QzMajor.log", "dwd_qz_major",
    "majorid bigint, businessid bigint, siteid bigint, majorname string, shortname string, "
    "status string, sequence string, creator string, createtime string, column_sitetype string, "
    "dt string, dn string")
QZ_MEMBER_PAPER_QUESTION = _spec(
    "QzMemberPaperQuestion.log", "dwd_qz_member_paper_question",
    "userid bigint, paperviewid bigint, chapterid bigint, sitecourseid bigint, questionid bigint, "
    "majorid bigint, useranswer string, istrue string, lasttime string, opertype string, "
    "paperid bigint, spendtime bigint, score decimal(38,18), question_answer bigint, "
    "dt string, dn string",
    scores=("score",), landing="ods_log_lines")
QZ_PAPER = _spec(
    "QzPaper.log", "dwd_qz_paper",
    "paperid bigint, papercatid bigint, courseid bigint, paperyear string, chapter string, "
    "suitnum string, papername string, status string, creator string, createtime string, "
    "totalscore decimal(38,18), chapterid bigint, chapterlistid bigint, dt string, dn string",
    scores=("totalscore",))
QZ_PAPER_VIEW = _spec(
    "QzPaperView.log", "dwd_qz_paper_view",
    "paperviewid bigint, paperid bigint, paperviewname string, paperparam string, openstatus string, "
    "explainurl string, iscontest string, contesttime string, conteststarttime string, "
    "contestendtime string, contesttimelimit string, dayiid bigint, status string, creator string, "
    "createtime string, paperviewcatid bigint, modifystatus string, description string, "
    "papertype string, downurl string, paperuse string, paperdifficult string, testreport string, "
    "paperuseshow string, dt string, dn string")
QZ_POINT = _spec(
    "QzPoint.log", "dwd_qz_point",
    "pointid bigint, courseid bigint, pointname string, pointyear string, chapter string, "
    "creator string, createtme string, status string, modifystatus string, excisenum bigint, "
    "pointlistid bigint, chapterid bigint, sequece string, pointdescribe string, pointlevel string, "
    "typelist string, score decimal(38,18), thought string, remid string, pointnamelist string, "
    "typelistids string, pointlist string, dt string, dn string",
    scores=("score",))
QZ_POINT_QUESTION = _spec(
    "QzPointQuestion.log", "dwd_qz_point_question",
    "pointid bigint, questionid bigint, questype bigint, creator string, createtime string, "
    "dt string, dn string",
    keys=("pointid", "questionid"))
QZ_QUESTION = _spec(
    "QzQuestion.log", "dwd_qz_question",
    "questionid bigint, parentid bigint, questypeid bigint, quesviewtype bigint, content string, "
    "answer string, analysis string, limitminute string, score decimal(38,18), splitscore string, "
    "status string, optnum bigint, lecture string, creator string, createtime string, "
    "modifystatus string, attanswer string, questag string, vanalysisaddr string, "
    "difficulty string, quesskill string, vdeoaddr string, dt string, dn string",
    scores=("score",))
QZ_QUESTION_TYPE = _spec(
    "QzQuestionType.log", "dwd_qz_question_type",
    "quesviewtype bigint, viewtypename string, questypeid bigint, description string, "
    "status string, creator string, createtime string, papertypename string, sequence string, "
    "remark string, splitscoretype string, dt string, dn string")
QZ_SITE_COURSE = _spec(
    "QzSiteCourse.log", "dwd_qz_site_course",
    "sitecourseid bigint, siteid bigint, courseid bigint, sitecoursename string, "
    "coursechapter string, sequence string, status string, creator string, createtime string, "
    "helppaperstatus string, servertype string, boardid bigint, showstatus string, "
    "dt string, dn string")
QZ_WEBSITE = _spec(
    "QzWebsite.log", "dwd_qz_website",
    "siteid bigint, sitename string, domain string, sequence string, multicastserver string, "
    "templateserver string, status string, creator string, createtime string, "
    "multicastgateway string, multicastport string, dt string, dn string")

# The 17 quiz loads in the order the nightly job runs them.
QUIZ_SPECS = (
    QZ_BUSINESS, QZ_CENTER, QZ_CENTER_PAPER, QZ_CHAPTER, QZ_CHAPTER_LIST, QZ_COURSE,
    QZ_COURSE_EDUSUBJECT, QZ_MAJOR, QZ_MEMBER_PAPER_QUESTION, QZ_PAPER, QZ_PAPER_VIEW,
    QZ_POINT, QZ_POINT_QUESTION, QZ_QUESTION, QZ_QUESTION_TYPE, QZ_SITE_COURSE, QZ_WEBSITE,
)
MEMBER_SPECS = (MEMBER, REGTYPE, PAYMENT, AD, WEBSITE, VIP_LEVEL)
ALL_SPECS = MEMBER_SPECS + QUIZ_SPECS
SPECS_BY_FILE = {s.file: s for s in ALL_SPECS}

# Captured message topics: one row per delivered message.
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The twelve text fields of a page-view message, in their published order.
PAGE_EVENT_FIELDS = (
    "app_id", "device_id", "distinct_id", "event_name", "ip", "last_event_name",
    "last_page_id", "next_event_name", "next_page_id", "page_id", "server_time", "uid",
)

# Landed lines: the file name, the landing day and the raw text line.
LANDED_SCHEMA = "file string, dt string, line string"

# Demo staff and department files read with their inferred JSON types.
STAFF_SCHEMA = "id bigint, name string, sal double, deptno bigint"
DEPT_SCHEMA = "deptno bigint, dname string, loc string"
